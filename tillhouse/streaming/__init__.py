"""Streaming jobs that incrementally update stored tables as files arrive.

Records can be duplicated or arrive arbitrarily late, and none may be lost. A watermark would drop late records, and
without one Spark's state store would grow without bound. These jobs therefore keep no streaming state: each
micro-batch is deduplicated against the stored partitions it touches, and every step is idempotent.

A micro-batch writes only its changes. Aggregate and latest-value tables get one row per changed key, and the rows
for each key are merged on read. The running job compacts these rows into larger files as they accumulate.
"""
