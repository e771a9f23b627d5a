"""Reports over the warehouse and the submitted files. All are plain DataFrame transformations that write no tables."""
