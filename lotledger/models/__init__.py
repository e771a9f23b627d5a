"""Deterministic models for imputing missing data and flagging suspect values."""
