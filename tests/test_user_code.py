from __future__ import annotations

from statistics import mean

from sluiceway.jobs import custom_code
from sluiceway.operators import user_code
from tests.comparing import assert_rows, read_table_rows


def test_map_groups_passes_complete_sorted_groups_across_batches(strained):
    keys = [None, "", "null", "a"]
    rows = [(keys[n % 7 % 4], -n) for n in range(100)]

    def collect_values(group, _prior_state):
        return {"key": group["key"][:1], "values": [group["value"].to_pylist()]}

    df = strained.createDataFrame(rows, "key string, value int")
    result_df = user_code.map_groups(
        df, ["key"], ["value"], collect_values, "key string, values array<int>"
    )
    assert_rows(
        result_df, [(key, sorted(v for k, v in rows if k == key)) for key in keys]
    )


def test_either_side_of_cogroup_may_be_empty(spark):
    def count_rows(left, right):
        key = (left if left.num_rows else right)["id"][:1]
        return {"id": key, "lefts": [left.num_rows], "rights": [right.num_rows]}

    left_df = spark.range(2)
    right_df = spark.range(1, 3).union(spark.range(1, 2))
    result_df = user_code.map_cogroups(
        left_df, right_df, ["id"], count_rows, "id long, lefts int, rights int"
    )
    assert_rows(result_df, [(0, 1, 0), (1, 1, 2), (2, 0, 1)])


def test_statements_are_split_on_unquoted_semicolons():
    script = """ a ';' ;; "'";\tb; b; 'open; """
    expected = ["a ';'", '"\'"', "b", "b", "'open;"]
    assert list(custom_code.split_statements(script)) == list(enumerate(expected, 1))


def test_merge_plans_group_files_in_order(spark, tables):
    mebibyte = 2**20
    cases = [
        (None, (0, False, 0, None)),
        ([None, 5], (1, False, 1, 5)),
        ([0, 0], (2, True, 1, 0)),
        ([16 * mebibyte] * 2, (2, False, 2, 16 * mebibyte)),
        ([8 * mebibyte] * 33, (33, True, 2, 256 * mebibyte)),
        ([1, 300 * mebibyte] + [1] * 30, (32, True, 3, 300 * mebibyte)),
        ([2**60 + 1, None], (1, False, 1, 2**60 + 1)),
    ]
    rows = [{"table_id": n, "file_bytes": sizes} for n, (sizes, _) in enumerate(cases)]
    plans_df = custom_code.file_merge_plans(spark, tables(catalog_tables=rows))
    assert_rows(plans_df, [(n, *plan) for n, (_, plan) in enumerate(cases)])


def test_merge_plans_pack_files_greedily_up_to_target_size(setting):
    def build_expected_plan(file_bytes):
        sizes = [size for size in file_bytes or [] if size is not None]
        needs_compaction = len(sizes) > 1 and mean(sizes) < 2**24
        group_sizes = []
        start = 0
        for end in range(1, len(sizes) + 1):
            if (
                not needs_compaction
                or end == len(sizes)
                or sum(sizes[start : end + 1]) > 2**28
            ):
                group_sizes.append(sum(sizes[start:end]))
                start = end
        return (
            len(sizes),
            needs_compaction,
            len(group_sizes),
            max(group_sizes, default=None),
        )

    catalog_rows = read_table_rows(setting[1], "catalog_tables")
    expected = [
        (table["table_id"], *build_expected_plan(table["file_bytes"]))
        for table in catalog_rows
    ]
    assert_rows(custom_code.file_merge_plans(*setting), expected)
