"""Load plans: the batch jobs that write and repair the target table."""
