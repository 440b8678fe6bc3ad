"""Jobs built on user-defined functions, called from SQL or applied to batches and groups."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import TRIM_CHARS
from sluiceway.functions.times import day_of, epoch_micros
from sluiceway.operators import user_code
from sluiceway.operators.aggregates import preaggregate_for_median
from sluiceway.operators.compiled_functions import (
    create_hive_session,
    register_hive_function,
)
from sluiceway.operators.sizing import repartition_if_small
from sluiceway.plans.statements import create_job_session
from sluiceway.session import move_to
from sluiceway.sources.compaction import SMALL_FILE_BYTES, TARGET_FILE_BYTES
from sluiceway.sources.tables import read_table

# Matches text up to the next unquoted semicolon. An unclosed quote extends to the end of input.
STATEMENT = re.compile(r"""(?:[^;'"]++|'[^']*+'?|"[^"]*+"?)++""")

HIVE_FUNCTIONS = {
    "each_entry": "org.apache.hadoop.hive.ql.udf.generic.GenericUDTFExplode",
    "upper_case": "org.apache.hadoop.hive.ql.udf.generic.GenericUDFUpper",
    "add_up": "org.apache.hadoop.hive.ql.udf.generic.GenericUDAFSum",
}

# Weight of the latest duration in the exponentially weighted moving average (EWMA).
SMOOTHING_FACTOR = 0.2


def fingerprint(texts: pa.Array) -> pa.Array:
    """Mask literals and normalise whitespace and ASCII case so query variants compare equal."""
    for pattern, replacement in (
        ("'[^']*'", "?"),
        ("[0-9]+", "?"),
        (r"[\x00-\x20]+", " "),
    ):
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return pc.ascii_lower(pc.ascii_trim(texts, " "))


def request_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each request's instruction using a scalar UDF called from SQL."""
    requests = read_table(spark, data_dir, "instructions")
    session = create_job_session(spark, {"requests": requests})
    user_code.register_scalar(session, "fingerprint", fingerprint, "string")
    query = "SELECT request_id, fingerprint(instruction) AS fingerprint FROM requests"
    return move_to(session.sql(query), spark)


REQUEST_FINGERPRINTS_SQL = r"""
SELECT request_id,
       instruction.regexp_replace('''[^'']*''', '?', 'g').regexp_replace('\d+', '?', 'g')
           .regexp_replace('[\x00-\x20]+', ' ', 'g').trim(' ')
           .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fingerprint
FROM instructions
"""


def weighted_median(values: pa.Array, weights: pa.Array) -> int:
    """Return the smallest value whose cumulative weight is at least half of the total."""
    numbers = values.to_numpy()
    sort_indices = np.argsort(numbers)
    cum_weights = np.cumsum(weights.to_numpy()[sort_indices])
    return int(
        numbers[sort_indices[np.argmax(cum_weights >= cum_weights[-1] - cum_weights)]]
    )


def median_access_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-weighted median access size per engine and day using a UDAF in SQL."""
    accesses = (
        read_table(spark, data_dir, "table_accesses")
        .filter(F.col("n_bytes").isNotNull() & (F.col("n_rows") > 0))
        .select(
            "access_id",
            "engine_id",
            day_of("logged_at").alias("log_day"),
            "n_bytes",
            "n_rows",
        )
    )
    sizes = preaggregate_for_median(
        accesses.distinct(), ["engine_id", "log_day"], "n_bytes", "n_rows", accesses
    )
    session = create_job_session(spark, {"sizes": sizes})
    user_code.register_aggregate(session, "weighted_median", weighted_median, "bigint")
    query = """
        SELECT engine_id, log_day, total_weight, weighted_median(n_bytes, n_rows) AS weighted_median
        FROM sizes GROUP BY engine_id, log_day, total_weight"""
    return move_to(session.sql(query), spark)


MEDIAN_ACCESS_SIZES_SQL = """
SELECT engine_id, log_day, total::BIGINT AS total_weight, min(n_bytes) AS weighted_median
FROM (SELECT engine_id, logged_at::DATE AS log_day, n_bytes,
             sum(n_rows) OVER (PARTITION BY engine_id, log_day) AS total,
             sum(n_rows) OVER (PARTITION BY engine_id, log_day ORDER BY n_bytes) AS so_far
      FROM (SELECT DISTINCT * FROM table_accesses WHERE n_bytes IS NOT NULL AND n_rows > 0))
WHERE 2 * so_far >= total GROUP BY 1, 2, 3
"""


def split_statements(script: str | None) -> Iterator[tuple[int, str]]:
    """Split a script into trimmed, non-blank statements numbered from 1."""
    statements = (
        statement.strip(TRIM_CHARS) for statement in STATEMENT.findall(script or "")
    )
    return enumerate(filter(None, statements), start=1)


def request_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each submitted script into statements using a UDTF called from SQL."""
    requests = read_table(spark, data_dir, "instructions").select(
        "request_id", "instruction"
    )
    session = create_job_session(spark, {"requests": repartition_if_small(requests)})
    input_schema = "script string"
    output_schema = "statement_no int, statement_text string"
    user_code.register_table_function(
        session, "split_statements", split_statements, input_schema, output_schema
    )
    query = """
        SELECT request_id, statement_no, statement_text
        FROM requests, LATERAL split_statements(instruction)"""
    return move_to(session.sql(query), spark)


REQUEST_STATEMENTS_SQL = r"""
SELECT request_id, generate_subscripts(pieces, 1)::INT AS statement_no,
       unnest(pieces) AS statement_text
FROM (SELECT request_id,
             regexp_extract_all(instruction, '([^;''"]|''[^'']*(''|$)|"[^"]*("|$))+')
                 .list_transform(lambda p:
                     regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
                 .list_filter(lambda p: p <> '') AS pieces
      FROM instructions)
"""


def column_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog columns by type using a Hive UDF, UDAF and UDTF registered by class name.

    Counts are computed as a sum of ones because Spark cannot load Hive's count UDAF.
    """
    session = create_hive_session(spark)
    for name, class_name in HIVE_FUNCTIONS.items():
        register_hive_function(session, name, class_name)
    read_table(session, data_dir, "catalog_tables").createOrReplaceTempView(
        "catalog_tables"
    )
    return session.sql("""
        SELECT upper_case(col_type) AS type_name, add_up(1) AS n_columns
        FROM catalog_tables LATERAL VIEW each_entry(tbl_columns.col_type) AS col_type
        GROUP BY type_name""")


COLUMN_TYPE_COUNTS_SQL = """
SELECT upper(entry.col_type) AS type_name, count(*) AS n_columns
FROM (SELECT unnest(tbl_columns) AS entry FROM catalog_tables) GROUP BY 1
"""


def compute_merged_sizes(sizes: list[int]) -> list[int]:
    """Return the file sizes after greedily merging adjacent files up to the target size."""
    merged_sizes = sizes[:1]
    for size in sizes[1:]:
        if merged_sizes[-1] + size > TARGET_FILE_BYTES:
            merged_sizes.append(size)
        else:
            merged_sizes[-1] += size
    return merged_sizes


def _plan_merges(tables: pa.RecordBatch) -> user_code.Columns:
    raw_sizes = tables["file_bytes"].to_pylist()
    file_sizes = [
        [size for size in sizes or [] if size is not None] for sizes in raw_sizes
    ]
    needs_merge = [
        len(sizes) > 1 and sum(sizes) < SMALL_FILE_BYTES * len(sizes)
        for sizes in file_sizes
    ]
    merged_sizes = [
        compute_merged_sizes(sizes) if merge else sizes
        for sizes, merge in zip(file_sizes, needs_merge)
    ]
    return {
        "table_id": tables["table_id"],
        "n_files": [len(sizes) for sizes in file_sizes],
        "needs_merge": needs_merge,
        "n_groups": [len(sizes) for sizes in merged_sizes],
        "largest_group": [max(sizes, default=None) for sizes in merged_sizes],
    }


def file_merge_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan small-file compaction for each table by mapping over Arrow record batches."""
    tables = read_table(spark, data_dir, "catalog_tables").select(
        "table_id", "file_bytes"
    )
    schema = "table_id bigint, n_files int, needs_merge boolean, n_groups int, largest_group bigint"
    return user_code.map_batches(tables, _plan_merges, schema)


class _EwmaSegment(NamedTuple):
    """Row count and first and last EWMA values of consecutive jobs, assuming no prior state."""

    length: int
    first: float
    last: float


def _compute_ewma(
    jobs: pa.RecordBatch, initial_ewma: float | None = None
) -> list[float]:
    def update_ewma(ewma: float, duration: float) -> float:
        return SMOOTHING_FACTOR * duration + (1 - SMOOTHING_FACTOR) * ewma

    durations = map(float, jobs["take_time"].to_numpy())
    return list(accumulate(durations, update_ewma, initial=initial_ewma))[
        -jobs.num_rows :
    ]


def _summarise_segment(jobs: pa.RecordBatch) -> _EwmaSegment:
    ewma_values = _compute_ewma(jobs)
    return _EwmaSegment(len(ewma_values), ewma_values[0], ewma_values[-1])


def _merge_segments(earlier: _EwmaSegment, later: _EwmaSegment) -> _EwmaSegment:
    """Merge two adjacent EWMA segments.

    EWMA is linear, so the earlier segment only adds a correction term that decays with each row.
    """
    correction = (1 - SMOOTHING_FACTOR) ** later.length * (earlier.last - later.first)
    return _EwmaSegment(
        earlier.length + later.length, earlier.first, later.last + correction
    )


def _smooth_durations(
    jobs: pa.RecordBatch, before: _EwmaSegment | None
) -> user_code.Columns:
    row_offset, initial_ewma = (before.length, before.last) if before else (0, None)
    return {
        "record_id": jobs["record_id"],
        "user_name": jobs["user_name"],
        "run_no": range(row_offset + 1, row_offset + jobs.num_rows + 1),
        "smoothed_seconds": _compute_ewma(jobs, initial_ewma),
    }


def smoothed_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EWMA of each user's job durations using a grouped map function."""
    finished_jobs = (
        read_table(spark, data_dir, "job_records")
        .filter((F.col("job_status") == "FINISH") & (F.col("take_time") >= 0))
        .select("record_id", "user_name", "start_time", "take_time")
    )
    return user_code.map_groups(
        finished_jobs.distinct(),
        keys=["user_name"],
        order=["start_time", "record_id"],
        function=_smooth_durations,
        schema="record_id bigint, user_name string, run_no bigint, smoothed_seconds double",
        handover=user_code.SliceStateCombiner(_summarise_segment, _merge_segments),
        sample_from=finished_jobs,
    )


SMOOTHED_DURATIONS_SQL = """
WITH RECURSIVE jobs AS MATERIALIZED (
    SELECT record_id, user_name, take_time,
           row_number() OVER (PARTITION BY user_name ORDER BY start_time, record_id) AS run_no
    FROM (SELECT DISTINCT * FROM job_records WHERE job_status = 'FINISH' AND take_time >= 0)),
smoothed AS (
    SELECT record_id, user_name, run_no, take_time::DOUBLE AS smoothed_seconds
    FROM jobs WHERE run_no = 1
    UNION ALL
    SELECT j.record_id, j.user_name, j.run_no, 0.2 * j.take_time + 0.8 * s.smoothed_seconds
    FROM smoothed s JOIN jobs j
        ON j.user_name IS NOT DISTINCT FROM s.user_name AND j.run_no = s.run_no + 1)
SELECT * FROM smoothed
"""


def _check_lifetime(
    records: pa.RecordBatch, accesses: pa.RecordBatch
) -> user_code.Columns:
    record_columns = records.to_pydict()
    out_of_range_count = None
    if records.num_rows:
        start = min(record_columns["start"])
        end = max(record_columns["end"])
        access_times = accesses["at"].to_pylist()
        out_of_range_count = sum(
            ts is not None and not start <= ts <= end for ts in access_times
        )
    return {
        "job_key": (records if records.num_rows else accesses)["job_key"][:1],
        "records": [sum(record_columns["records"])],
        "accesses": [accesses.num_rows],
        "stray_accesses": [out_of_range_count],
    }


def stray_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accesses outside each job's recorded lifetime by cogrouping the job and access logs."""
    job_log = read_table(spark, data_dir, "job_records").filter(F.col("job_key") != "")
    access_log = read_table(spark, data_dir, "table_accesses").filter(
        F.col("job_key") != ""
    )
    records = job_log.select(
        "record_id", "job_key", "start_time", "emitted_at"
    ).distinct()
    accesses = access_log.select("access_id", "job_key", "accessed_at").distinct()
    splitter = user_code.CogroupSplitter(
        condense={
            "start": F.min("start"),
            "end": F.max("end"),
            "records": F.sum("records"),
        },
        merge={
            "records": F.max("records"),
            "accesses": F.sum("accesses"),
            "stray_accesses": F.sum("stray_accesses"),
        },
    )
    return user_code.map_cogroups(
        records.select(
            "job_key",
            epoch_micros(F.col("start_time")).alias("start"),
            epoch_micros(F.col("emitted_at")).alias("end"),
            F.lit(1).cast("bigint").alias("records"),
        ),
        accesses.select("job_key", epoch_micros(F.col("accessed_at")).alias("at")),
        keys=["job_key"],
        function=_check_lifetime,
        schema="job_key string, records bigint, accesses bigint, stray_accesses bigint",
        pieces=splitter,
        sample_from=job_log.select("job_key").union(access_log.select("job_key")),
    )


STRAY_ACCESSES_SQL = """
SELECT job_key, coalesce(n, 0) AS records, count(access_id) AS accesses,
       if(n IS NULL, NULL, count(*) FILTER (accessed_at NOT BETWEEN began AND ended))
           AS stray_accesses
FROM (SELECT job_key, count(DISTINCT record_id) AS n, min(start_time) AS began,
             max(emitted_at) AS ended
      FROM job_records WHERE job_key <> '' GROUP BY 1)
FULL JOIN (SELECT DISTINCT * FROM table_accesses WHERE job_key <> '') USING (job_key)
GROUP BY job_key, n
"""
