"""Load plans: multi-step jobs that build and maintain stored tables.

Jobs are idempotent: rerunning one, or restarting it after an interruption, produces the same table. Without a
``target``, a job writes to a new directory under ``spark.checkpoint.dir``.
"""
