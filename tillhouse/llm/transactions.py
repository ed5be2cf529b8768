"""Assemble web archive (WARC) records into one nested row per capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    flatten,
    get,
    lit,
    md5,
    pmod,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)

from tillhouse.llm.key_filter import split_by_keys
from tillhouse.llm.rows import left_join_lookup
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import checkpoint

# Primary records hold the result of a fetch; auxiliary records hold the associated request and metadata.
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")


def assemble_transactions(
    records: DataFrame, *, row_records: int = 10_000
) -> DataFrame:
    """Group the records from ``warc.read_warc`` into captures by their concurrent-to fields, across archive files.

    Returns one row per capture with ``capture_id``, ``url``, ``date``, ``response`` (the response, revisit or resource
    record), and the arrays ``requests`` and ``metadata``, sorted by record ID. A request matches a response if either
    references the other. Metadata records match the same way, falling back to the capture of a linked request.

    An auxiliary record linked to several captures is assigned to the one with the lowest ID. If linked to none, it
    starts a capture with a null response. To bound row size, a capture with more than ``row_records`` records, which
    only a faulty crawler produces, is split into additional rows with ``part`` greater than 0.

    Records in a capture are deduplicated by type and ID, keeping the greatest. A missing ID is replaced with a hash of
    the record's fields. Other record types, such as ``warcinfo``, are dropped. Extra columns are preserved in the
    nested records. Empty input yields empty output. Responses, which hold the payloads, are shuffled only once.
    """
    record = struct("*")
    records = records.filter(
        col("record_type").isin(*PRIMARY_RECORD_TYPES, *AUXILIARY_RECORD_TYPES)
    ).select(
        coalesce("record_id", sha2(to_json(record), 256)).alias("id"),
        col("record_type").alias("kind"),
        record.alias("record"),
    )
    assigned = _with_part_id(_with_capture_id(checkpoint(records)), row_records)

    def collect_sorted_records(record_type: str) -> Column:
        return sort_array(
            collect_list(when(col("kind") == record_type, struct("id", "record")))
        )

    def deduplicate_records(name: str) -> Column:
        return F.filter(
            name, lambda entry, i: ~entry.id.eqNullSafe(get(name, i + 1).id)
        )["record"]

    captures = assigned.groupBy("capture_id", "part").agg(
        F.max(when(_is_primary_record(), col("record"))).alias("response"),
        collect_sorted_records("request").alias("requests"),
        collect_sorted_records("metadata").alias("metadata"),
    )
    captures = captures.withColumns(
        {name: deduplicate_records(name) for name in ("requests", "metadata")}
    )
    main_record = coalesce("response", get("requests", 0), get("metadata", 0))
    return captures.select(
        "capture_id",
        "part",
        main_record.url.alias("url"),
        main_record.date.alias("date"),
        "response",
        "requests",
        "metadata",
    )


def _is_primary_record() -> Column:
    return col("kind").isin(*PRIMARY_RECORD_TYPES)


def _with_capture_id(records: DataFrame) -> DataFrame:
    """Add ``capture_id``: a primary record's own ID, or the lowest ID that an auxiliary record references.

    If that ID matches no primary record, the auxiliary record's capture is resolved through its other links.
    """
    referenced_id = when(~_is_primary_record(), array_min("record.concurrent_to"))
    records = records.withColumn("capture_id", coalesce(referenced_id, "id"))
    captures = records.groupBy("capture_id").agg(
        every(~_is_primary_record()).alias("is_stray")
    )
    join_key = md5("capture_id").alias("key")
    unmatched_keys = checkpoint(
        captures.filter("is_stray").select(join_key, "is_stray")
    )
    if unmatched_keys.isEmpty():
        return records

    auxiliary = checkpoint(
        left_join_lookup(
            records.filter(~_is_primary_record()).select("*", join_key),
            unmatched_keys,
            "key",
        ).drop("key")
    )
    assigned = records.filter(_is_primary_record())
    for record_type in AUXILIARY_RECORD_TYPES:
        records_of_type = auxiliary.filter(col("kind") == record_type)
        matched = records_of_type.filter(col("is_stray").isNull()).drop("is_stray")
        assigned = union_by_name(
            assigned,
            matched,
            _assign_unmatched_records(records_of_type.filter("is_stray"), assigned),
        )
    return assigned


def _assign_unmatched_records(unmatched: DataFrame, assigned: DataFrame) -> DataFrame:
    """Assign each unmatched record to the capture of a linked record in ``assigned``, or else to its own capture.

    A record's join keys (``tie``) are its own ID and the IDs it references. Two records are linked if they share a
    key. Each key resolves to at most one capture, so the joins never fan out.
    """
    referenced_ids = array_compact(coalesce("record.concurrent_to", array()))
    join_key = explode(array_append(referenced_ids, col("id"))).alias("tie")
    unmatched_keys = checkpoint(unmatched.select("id", join_key))
    candidates, _ = split_by_keys(
        assigned.select("id", "kind", "capture_id", join_key), unmatched_keys, "tie"
    )
    # For each key, prefer primary records, then matches on a record's own ID, then the lowest capture ID.
    priority = struct(~_is_primary_record(), col("tie") != col("id"), "capture_id")
    best_per_key = checkpoint(
        candidates.groupBy("tie").agg(F.min(priority).alias("claim"))
    )
    matches = lookup(unmatched_keys, best_per_key, ["tie"], max_bytes=-1).select(
        "id", "claim"
    )
    grouped = union_by_name(unmatched.select("id", "kind", "record"), matches).groupBy(
        "id"
    )
    capture_id = coalesce(F.min("claim").capture_id, "id").alias("capture_id")
    return checkpoint(
        grouped.agg(
            F.max("kind").alias("kind"), F.max("record").alias("record"), capture_id
        )
    )


def _with_part_id(records: DataFrame, row_records: int) -> DataFrame:
    """Add ``part`` to split oversized captures. Deduplicate first, since duplicates could overflow a single part."""

    def find_oversized_captures(auxiliary: DataFrame) -> DataFrame:
        capture_sizes = auxiliary.groupBy("capture_id").agg(
            (count("*") + 1).alias("count")
        )
        return checkpoint(capture_sizes.filter(col("count") > row_records))

    auxiliary = records.filter(~_is_primary_record())
    if find_oversized_captures(auxiliary).isEmpty():
        return records.withColumn("part", lit(0))
    deduplicated = checkpoint(
        auxiliary.groupBy("id", "kind", "capture_id").agg(
            F.max("record").alias("record")
        )
    )
    part_id = pmod(xxhash64("id"), ceil(col("count") / row_records)).cast("int")
    salted = (
        lookup(
            deduplicated,
            find_oversized_captures(deduplicated),
            ["capture_id"],
            max_bytes=-1,
        )
        .withColumn("part", part_id)
        .drop("count")
    )
    return union_by_name(records.filter(_is_primary_record()), salted).fillna(
        0, ["part"]
    )


def with_original(transactions: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` to each revisit, evaluated on the original transaction it references, or null if that is missing.

    Revisits with a hot key (a payload shared by a large fraction of all captures) are joined without a shuffle.
    """
    transactions = checkpoint(
        transactions.withColumn("original_id", col("response.refers_to"))
    )
    originals = transactions.filter(col("response").isNotNull()).select(
        col("capture_id").alias("original_id"),
        *(column.alias(name) for name, column in columns.items()),
    )
    is_revisit = col("original_id").isNotNull()
    revisits = lookup(
        transactions.filter(is_revisit), originals, ["original_id"], max_bytes=-1
    )
    return union_by_name(revisits, transactions.filter(~is_revisit).drop(*columns))


def get_metadata_field(name: str) -> Column:
    """Return the first value of the named field in a transaction's metadata records."""
    lines = flatten(
        transform(
            "metadata", lambda record: split(record.payload.cast("string"), "\r?\n")
        )
    )
    line = get(F.filter(lines, lambda line: line.startswith(f"{name}:")), 0)
    return trim(substr(line, lit(len(name) + 2)))
