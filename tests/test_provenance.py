"""Tests for job dependencies and the shuffles needed to compute them."""

from lineweave.jobs.inputs import Inputs
from lineweave.operators import processes, provenance
from tests.compare import to_sorted_rows
from tests.estate import timestamp_at, make_execution, make_df, leaf, write_input_tables

PROCESS_DATASETS_SCHEMA = "process_qn string, role string, qualified_name string, started_at timestamp, ended_at timestamp, job string"


def make_process_datasets(spark, *rows):
    timestamped_rows = [
        (process, role, name, timestamp_at(start), timestamp_at(end), job)
        for process, role, name, start, end, job in rows
    ]
    return make_df(spark, PROCESS_DATASETS_SCHEMA, timestamped_rows).selectExpr(
        "*", "'spark_table' AS type_name"
    )


def test_job_dependencies_handle_timestamp_ties_and_unnamed_jobs(spark, either_slicing):
    datasets = make_process_datasets(
        spark,
        ("a.19", "output", "t", 0, 10, "overwritten"),
        ("b.11", "discarded", "t", 0, 10, "load"),
        ("c.100", "input", "t", 10, 11, "too early"),
        ("c.200", "input", "t", 12, 13, "report"),
        ("c.300", "input", "t", 12, 13, "report"),
        ("c.400", "input", "t", 15, 30, ""),
        ("c.500", "input", "t", 15, 16, None),
        ("d.1", "output", "t", 0, 20, None),
        ("c.600", "input", "t", 21, 22, "report"),
        ("c.600", "input", "never written", 21, 22, "report"),
    )
    assert to_sorted_rows(provenance.compute_job_dependencies(datasets)) == [
        ("load", "", 1, 1, 5, 5),
        ("load", "report", 2, 1, 2, 2),
    ]
    assert to_sorted_rows(
        provenance.find_last_writers(datasets), *datasets.columns
    ) == to_sorted_rows(datasets.where("role = 'input'"))
    assert provenance.compute_job_dependencies(datasets.where("false")).isEmpty()


def test_reads_are_shuffled_with_single_timestamp_column(spark):
    dependencies = provenance.compute_job_dependencies(
        make_process_datasets(spark, ("a.1", "input", "t", 0, 1, "report"))
    )
    node = dependencies._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Window":
        node = node.child()
    assert [
        field.dataType().typeName() for field in node.child().schema().fields()
    ].count("timestamp") == 1


def run_harvest_without_broadcast(spark, input_dir, spark_conf):
    """Run ``process_datasets`` with auto-broadcast disabled and return its sorted rows and final physical plan."""
    session = spark.newSession()
    for key, value in (
        spark_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ).items():
        session.conf.set(key, value)
    inputs = Inputs(session, input_dir)
    datasets = processes.process_datasets(inputs.runs, inputs["plan_nodes"], "job")
    rows = sorted(map(tuple, datasets.collect()))
    return (
        rows,
        datasets._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0],
    )


def test_process_datasets_are_shuffled_once(spark, tmp_path):
    executions = [
        make_execution(1, out_table="b"),
        make_execution(2, root_execution_id=1, out_table="a", app_name="nested"),
        make_execution(3, out_table="", app_name="load"),
        make_execution(4, None, root_execution_id=3),
        make_execution(5, out_table="c", app_id=None),
        make_execution(6),
    ]
    nodes = [
        leaf(1, "a"),
        leaf(2, "a"),
        leaf(3, None),
        leaf(4, "only queried"),
        leaf(5, "a"),
    ]
    rows, plan = run_harvest_without_broadcast(
        spark,
        write_input_tables(tmp_path, executions=2 * executions, plan_nodes=2 * nodes),
        {},
    )
    assert rows == [
        ("app.1", "discarded", "spark_table", "app.db.a", None),
        ("app.1", "input", "spark_table", "app.db.a", None),
        ("app.1", "output", "spark_table", "app.db.b", None),
        ("app.3", "output", "spark_table", "app.db.", "load"),
    ]
    assert not [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning" in line and "qualified_name" in line
    ]


def test_process_with_many_inputs_uses_skew_join(spark, tmp_path):
    executions = [make_execution(n, out_table="out") for n in range(20)]
    input_dir = write_input_tables(
        tmp_path,
        executions=executions,
        plan_nodes=[leaf(0, f"t{n}", n) for n in range(5000)],
    )
    size_conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    rows, plan = run_harvest_without_broadcast(
        spark,
        input_dir,
        {f"spark.sql.adaptive.{key}": "100b" for key in size_conf_keys},
    )
    assert len(rows) == 5020 and "skew=true" in plan
