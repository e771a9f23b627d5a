"""Jobs that compose operators to read from an inbox and write to the warehouse.

Every job takes a ``Run``. Its writes are committed atomically, and reruns with the same run id are idempotent.
"""
