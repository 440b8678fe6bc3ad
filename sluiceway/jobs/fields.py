"""Row-level transformations of names, URIs, dates, hashes, arrays, maps, JSON and XML."""

from __future__ import annotations

from datetime import timedelta
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.maps import map_from_entries_last_wins, parse_entries
from sluiceway.functions.numbers import MEBIBYTE, ceil_div, finite_or_null
from sluiceway.functions.text import (
    empty_to_null,
    error_headline,
    error_traceback,
    unchunked_base64,
)
from sluiceway.functions.times import day_of, period_number
from sluiceway.functions.uris import parse_uri
from sluiceway.functions.xml_text import element_text, parse_xml_document
from sluiceway.jobs.gateway import VARIABLES_SQL, with_variables
from sluiceway.operators.aggregates import pairs_to_map
from sluiceway.operators.sizing import repartition_if_small
from sluiceway.sources.tables import read_table

DATABASE_FOLDER = r"(?:\A|/)([^/]*)\.db(?:/|\z)"


def account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise team names, compute their edit distance to ``billing``, and format user names."""
    user_name = F.col("user_name")
    team = F.col("team_clean")
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.withColumn("team_clean", F.lower(F.trim("team"))).select(
        "account_id",
        team,
        F.length(team).alias("team_length"),
        F.translate(team, "/=&", "___").alias("team_slug"),
        F.levenshtein(team, F.lit("billing")).alias("billing_distance"),
        F.upper(user_name).alias("name_upper"),
        F.instr(user_name, "_").alias("underscore_at"),
        F.substring_index(user_name, "_", 1).alias("name_stem"),
        F.lpad(user_name, 12, "*").alias("name_padded"),
        F.coalesce(F.concat(user_name, F.lit("@"), team), user_name).alias("handle"),
    )


ACCOUNT_NAMES_SQL = r"""
SELECT account_id, lower(trim(team, ' ')) AS team_clean, length(team_clean)::INT AS team_length,
       translate(team_clean, '/=&', '___') AS team_slug,
       levenshtein(regexp_replace(team_clean, '[^\x00-\x7F]', '?', 'g'), 'billing')::INT
           AS billing_distance,
       upper(replace(user_name, 'ß', 'ss')) AS name_upper,
       instr(user_name, '_')::INT AS underscore_at, string_split(user_name, '_')[1] AS name_stem,
       lpad(user_name, 12, '*') AS name_padded,
       user_name || coalesce('@' || team_clean, '') AS handle
FROM accounts
"""


def table_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each table's location URI into its components and extract the database directory."""
    uri_parts = parse_uri(F.col("location_uri"))
    return read_table(spark, data_dir, "catalog_tables").select(
        "table_id",
        *[part.alias(f"uri_{name}") for name, part in uri_parts.items()],
        empty_to_null(F.regexp_extract(uri_parts["path"], DATABASE_FOLDER, 1)).alias(
            "db_folder"
        ),
    )


TABLE_LOCATIONS_SQL = r"""
SELECT table_id, nullif(u.scheme, '') AS uri_scheme,
       nullif(regexp_replace(regexp_replace(u.authority, ':\d{1,5}$', ''), '(?s)^.*@', ''), '')
           AS uri_host,
       nullif(regexp_extract(u.authority, ':(\d{1,5})$', 1), '')::INT AS uri_port,
       nullif(u.path, '') AS uri_path, nullif(u.query, '') AS uri_query,
       nullif(list_filter(string_split(u.path, '/'), lambda s: s LIKE '%.db')[1][:-4], '')
           AS db_folder
FROM (SELECT table_id,
             regexp_extract(location_uri, '^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?',
                            ['scheme', 'authority', 'path', 'query']) AS u
      FROM catalog_tables)
"""


def request_calendar_fields(
    spark: SparkSession,
    data_dir: str,
    retention_days: int = 90,
    time_zone: str = "America/New_York",
) -> DataFrame:
    """Derive calendar fields, the retention date and local time for each request.

    Results do not depend on the session time zone.
    """
    received_at = F.col("received_at")
    request_day = day_of("received_at")
    # Cast to string because date_format would first convert to the session time zone.
    hour_label = F.translate(
        F.substring_index(received_at.cast("string"), ":", 1), " -", "-"
    )
    return read_table(spark, data_dir, "instructions").select(
        "request_id",
        request_day.alias("request_day"),
        (F.weekday(request_day) + 1).alias("iso_weekday"),
        F.weekofyear(request_day).alias("iso_week"),
        F.trunc(request_day, "month").alias("month_start"),
        F.last_day(request_day).alias("month_end"),
        F.datediff(F.last_day(request_day), request_day).alias("days_left"),
        F.date_add(request_day, retention_days).alias("keep_until"),
        F.add_months(request_day, 1).alias("next_month"),
        period_number(received_at, timedelta(seconds=1)).alias("epoch_seconds"),
        hour_label.alias("hour_label"),
        F.convert_timezone(F.lit("UTC"), F.lit(time_zone), received_at).alias(
            "local_at"
        ),
    )


REQUEST_CALENDAR_FIELDS_SQL = """
SELECT request_id, received_at::DATE AS request_day, isodow(request_day)::INT AS iso_weekday,
       week(request_day)::INT AS iso_week, date_trunc('month', request_day)::DATE AS month_start,
       last_day(request_day) AS month_end, (month_end - request_day)::INT AS days_left,
       request_day + 90 AS keep_until, (request_day + INTERVAL 1 MONTH)::DATE AS next_month,
       epoch(date_trunc('second', received_at))::BIGINT AS epoch_seconds,
       strftime(received_at, '%Y%m%d-%H') AS hour_label,
       timezone('America/New_York', timezone('UTC', received_at)) AS local_at
FROM instructions
"""


def access_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billing amounts, size metrics and ratios for each access."""
    n_bytes = F.col("n_bytes")
    n_rows = F.col("n_rows")
    charge = F.col("charge")
    cpu_seconds = finite_or_null(F.col("cpu_seconds"))
    return read_table(spark, data_dir, "table_accesses").select(
        "access_id",
        F.round(charge, 3).alias("charge_up"),
        F.bround(charge, 3).alias("charge_even"),
        F.when(charge < 0, 0)
        .otherwise(charge)
        .cast("decimal(12,4)")
        .alias("charge_due"),
        ceil_div(n_bytes, MEBIBYTE).alias("mebibytes"),
        n_bytes.bitwiseAND(0xFFFF).cast("int").alias("low_bits"),
        F.log10(n_bytes).alias("log_bytes"),
        F.when(n_rows > 0, n_bytes / n_rows).alias("bytes_per_row"),
        F.pmod(n_rows, F.lit(7)).cast("int").alias("rows_mod"),
        F.sqrt(F.abs(cpu_seconds)).alias("cpu_root"),
        F.atan(cpu_seconds).alias("cpu_angle"),
    )


ACCESS_MEASURES_SQL = """
SELECT access_id, round(charge, 3)::DECIMAL(12,3) AS charge_up,
       if(abs(charge * 10000) % 20 = 5, charge - sign(charge) * 0.0005, round(charge, 3))
           ::DECIMAL(12,3) AS charge_even,
       if(charge < 0, 0, charge)::DECIMAL(12,4) AS charge_due,
       ceil(n_bytes / 1048576)::BIGINT AS mebibytes, (n_bytes & 65535)::INT AS low_bits,
       log10(if(n_bytes > 0, n_bytes, NULL)) AS log_bytes,
       n_bytes / if(n_rows > 0, n_rows, NULL) AS bytes_per_row,
       ((n_rows % 7 + 7) % 7)::INT AS rows_mod, sqrt(abs(cpu)) AS cpu_root, atan(cpu) AS cpu_angle
FROM (SELECT *, if(isfinite(cpu_seconds), cpu_seconds, NULL) AS cpu FROM table_accesses)
"""


def request_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash instructions for change detection and encode variables and tokens for transport."""
    return read_table(spark, data_dir, "instructions").select(
        "request_id",
        F.md5("instruction").alias("md5_hex"),
        F.sha1("instruction").alias("sha1_hex"),
        F.sha2("instruction", 256).alias("sha256_hex"),
        F.crc32("instruction").alias("crc"),
        unchunked_base64(F.col("variables_json")).alias("variables_base64"),
        F.hex("auth_token").alias("token_hex"),
    )


def table_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per data file of each table, with table-level file statistics."""
    sizes = F.col("file_bytes")
    non_null_sizes = F.array_compact(sizes)
    table_stats = {
        "n_files": F.array_size(sizes),
        "has_empty_file": F.array_contains(non_null_sizes, 0),
        "third_size": F.get(sizes, 2),
        "largest_sizes": F.slice(F.sort_array(non_null_sizes, asc=False), 1, 3),
    }
    # Add the statistics before exploding so they are computed once per table.
    tables = read_table(spark, data_dir, "catalog_tables").withColumns(table_stats)
    exploded_sizes = F.posexplode_outer(sizes).alias("index", "size_bytes")
    files = tables.select("table_id", *table_stats, exploded_sizes)
    file_no = F.zeroifnull(F.col("index") + 1).alias("file_no")
    return files.select("table_id", file_no, "size_bytes", *table_stats)


TABLE_FILE_SIZES_SQL = """
WITH facts AS (
    SELECT table_id, len(file_bytes)::INT AS n_files,
           list_contains(file_bytes, 0) AS has_empty_file,
           file_bytes[3] AS third_size,
           list_reverse_sort(list_filter(file_bytes, lambda b: b IS NOT NULL))[:3] AS largest_sizes
    FROM catalog_tables),
files AS (
    SELECT table_id, generate_subscripts(file_bytes, 1)::INT AS file_no,
           unnest(file_bytes) AS size_bytes
    FROM catalog_tables)
SELECT table_id, coalesce(file_no, 0) AS file_no, size_bytes, n_files, has_empty_file, third_size,
       largest_sizes
FROM facts LEFT JOIN files USING (table_id)
"""


def partition_spec_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode partition specs such as ``dt=2024-02-03/zone=north`` into key-value rows."""
    spec = F.col("spec")
    return (
        read_table(spark, data_dir, "table_accesses")
        .filter(F.col("partition_spec").isNotNull())
        .select("access_id", "partition_spec")
        .distinct()
        .select("access_id", parse_entries(F.col("partition_spec")).alias("entries"))
        .select("access_id", map_from_entries_last_wins(F.col("entries")).alias("spec"))
        .select(
            "access_id",
            F.explode_outer(spec).alias("spec_key", "spec_value"),
            F.size(spec).alias("n_keys"),
            spec["dt"].alias("dt_value"),
        )
        # With a plain explode, Spark infers an empty-map filter that parses each spec twice more.
        .filter(F.col("spec_key").isNotNull())
    )


PARTITION_SPEC_ENTRIES_SQL = """
WITH entries AS (
    SELECT access_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS entry
    FROM (SELECT DISTINCT access_id, string_split(partition_spec, '/') AS parts
          FROM table_accesses)),
winners AS (
    SELECT access_id, string_split(entry, '=')[1] AS spec_key,
           if(contains(entry, '='), entry[instr(entry, '=') + 1:], NULL) AS spec_value
    FROM entries WHERE entry <> ''
    QUALIFY place = max(place) OVER (PARTITION BY access_id, spec_key))
SELECT *, (count(*) OVER w)::INT AS n_keys,
       max(spec_value) FILTER (spec_key = 'dt') OVER w AS dt_value
FROM winners WINDOW w AS (PARTITION BY access_id)
"""


def request_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from each request's variables.

    All derived columns are null unless ``variables_json`` is a JSON array of objects.
    """
    variables = F.col("variables")
    day_variables = F.filter(variables, lambda variable: variable["name"] == "day")
    requests = read_table(spark, data_dir, "instructions").select(
        "request_id", "variables_json"
    )
    return with_variables(repartition_if_small(requests)).select(
        "request_id",
        F.array_size(variables).alias("n_variables"),
        variables["name"].alias("variable_names"),
        F.get(variables, 0)["value"].alias("first_text"),
        F.try_element_at(day_variables, F.lit(-1))["value"].alias("day_text"),
    )


REQUEST_VARIABLES_SQL = f"""
SELECT request_id, len(v)::INT AS n_variables,
       list_transform(v, lambda x: x.name) AS variable_names, v[1].value AS first_text,
       list_filter(v, lambda x: x.name = 'day')[-1].value AS day_text
FROM ({VARIABLES_SQL})
"""


def _settings_facts(root: Element) -> dict:
    document = Element("document")
    document.append(root)
    queues = document.findall("configuration/property[name='run.queue']")
    return {
        "n_properties": len(document.findall("configuration/property")),
        "n_locked": len(document.findall("configuration/property[@locked='true']")),
        "queue_name": element_text(queues[-1].find("value")) if queues else None,
    }


def settings_file_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each XML config is well-formed and extract its property counts and queue."""
    schema = "n_properties int, n_locked int, queue_name string"
    documents = read_table(spark, data_dir, "config_documents").select(
        "config_id", "xml_text"
    )
    return (
        repartition_if_small(documents)
        .withColumn(
            "facts", parse_xml_document(F.col("xml_text"), _settings_facts, schema)
        )
        .select("config_id", F.col("facts").isNotNull().alias("well_formed"), "facts.*")
    )


def job_setting_maps(settings: DataFrame) -> DataFrame:
    """Build a ``settings`` map per ``job_key``, keeping the last value for duplicate keys."""
    return pairs_to_map(
        settings,
        ["job_key"],
        "setting_key",
        "setting_value",
        order="setting_id",
        into="settings",
    )


def effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's effective settings as key and value arrays, sorted by key."""
    return job_setting_maps(read_table(spark, data_dir, "job_settings")).select(
        "job_key",
        F.size("settings").alias("n_keys"),
        F.map_keys("settings").alias("setting_keys"),
        F.map_values("settings").alias("setting_values"),
    )


EFFECTIVE_SETTINGS_SQL = """
SELECT job_key, count(*)::INT AS n_keys, list(setting_key ORDER BY setting_key) AS setting_keys,
       list(setting_value ORDER BY setting_key) AS setting_values
FROM (SELECT * FROM job_settings
      QUALIFY setting_id = max(setting_id) OVER (PARTITION BY job_key, setting_key))
GROUP BY job_key
"""


def error_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each logged error into its first line and an array of traceback lines."""
    error_text = F.col("result_data")
    records = read_table(spark, data_dir, "job_records")
    errors = (
        records.filter(F.col("result_type") == "error")
        .select("record_id", error_text)
        .distinct()
    )
    return errors.select(
        "record_id",
        error_headline(error_text).alias("headline"),
        error_traceback(error_text).alias("traceback"),
    )


ERROR_PARTS_SQL = r"""
SELECT DISTINCT record_id,
       regexp_replace(string_split(result_data, chr(10))[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
           AS headline,
       regexp_extract_all(result_data, '[^\n]*\n|[^\n]+')[2:] AS traceback
FROM job_records WHERE result_type = 'error'
"""
