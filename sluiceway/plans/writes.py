"""Enforce the per-write partition limit on submitted SQL.

Spark has no built-in limit and executes write statements eagerly, so each statement is first
parsed and analyzed without being executed. The analyzed plan provides the source query of each
partitioned write, whose output partitions are then counted as for any DataFrame. This covers
``INSERT`` and ``CREATE TABLE ... AS`` for both file-based data source tables and Hive tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.sources.catalog import check_partition_count

# Logical plan node names for writes, and for statements whose nested SQL cannot be inspected.
WRITE_NODES = {"InsertIntoStatement", "CreateTableAsSelect"}
CTE_NODE = "WithCTE"
WRAPPER_NODES = {"Union", "UnresolvedWith", CTE_NODE}
UNRESOLVED_IDENTIFIER_NODE = "PlanWithUnresolvedIdentifier"
INDIRECT_EXECUTION_NODES = {
    "UnresolvedExecuteImmediate": "EXECUTE IMMEDIATE",
    "CompoundBody": "BEGIN ... END",
}


def check_partition_limit(
    session: SparkSession, statement: str, params: Mapping[str, Any]
) -> None:
    """Raise ``TooManyPartitions`` if the statement would exceed the limit, without executing it."""
    jvm, jspark = session._jvm, session._jsparkSession
    parsed_plan = _parse_plan(session, statement, params)
    if parsed_plan.nodeName() in INDIRECT_EXECUTION_NODES:
        raise ValueError(
            f"{INDIRECT_EXECUTION_NODES[parsed_plan.nodeName()]} is not accepted; submit a script instead"
        )
    if not any(
        node.nodeName() in {*WRITE_NODES, UNRESOLVED_IDENTIFIER_NODE}
        for node in _parts(parsed_plan)
    ):
        return
    skip_mode = jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
    analyzed_plan = jspark.sessionState().executePlan(parsed_plan, skip_mode).analyzed()
    for command in _parts(analyzed_plan):
        if partition_by := _get_partition_columns(command):
            query = command.query()
            if analyzed_plan.nodeName() == CTE_NODE:
                query = analyzed_plan.withNewPlan(query)
            source_df = DataFrame(
                jvm.org.apache.spark.sql.classic.Dataset.ofRows(jspark, query), session
            )
            check_partition_count(
                source_df.toDF(*_items(command.outputColumnNames())), partition_by
            )


def _parse_plan(
    session: SparkSession, statement: str, params: Mapping[str, Any]
) -> JavaObject:
    sql = session._jvm.org.apache.spark.sql
    jspark = session._jsparkSession
    # Use the optimizer's constant folding to reduce each value, including lists, to one literal.
    query_execution = (
        session.range(1).select(*map(F.lit, params.values()))._jdf.queryExecution()
    )
    expressions = (
        _items(query_execution.optimizedPlan().expressions()) if params else []
    )
    literals = {name: expr.child() for name, expr in zip(params, expressions)}
    param_context = sql.catalyst.parser.NamedParameterContext(
        session._jvm.PythonUtils.toScalaMap(literals)
    )
    # The parser reads its configuration from the thread's active session.
    previous_session = sql.classic.SparkSession.getActiveSession()
    sql.classic.SparkSession.setActiveSession(jspark)
    try:
        return (
            jspark.sessionState()
            .sqlParser()
            .parsePlanWithParameters(statement, param_context)
        )
    finally:
        sql.classic.SparkSession.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def _parts(plan: JavaObject) -> Iterator[JavaObject]:
    """Unwrap union and CTE nodes, yielding the statement or each insert of a multi-insert."""
    if plan.nodeName() in WRAPPER_NODES:
        for child in _items(plan.children()):
            yield from _parts(child)
    else:
        yield plan


def _get_partition_columns(command: JavaObject) -> list[str]:
    match command.nodeName():
        case "InsertIntoHadoopFsRelationCommand" | "InsertIntoHiveTable":
            return [column.name() for column in _items(command.partitionColumns())]
        case "CreateDataSourceTableAsSelectCommand":
            return _items(command.table().partitionColumnNames())
        case "CreateHiveTableAsSelectCommand":
            return _items(command.tableDesc().partitionColumnNames())
    return []


def _items(scala_seq: JavaObject) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
