"""Evaluate the machine learning jobs on held-out data."""

import math
from collections import Counter
from datetime import timedelta
from itertools import combinations
from statistics import mean, median

import pyarrow.parquet as pq
import pytest

from lineweave.jobs import learning
from lineweave.sources.schemas import SCHEMAS
from lineweave.sources.warehouse import Warehouse
from tests.compare import to_sorted_rows, run_sql
from tests.estate import (
    SECONDS_PER_DAY,
    timestamp_at,
    make_execution,
    leaf,
    write_input_tables,
)


def read_tables(input_dir) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(input_dir / f"{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def test_failures_are_ranked_above_successes(spark, data_dir, tmp_path):
    scored = (
        learning.failure_risk(spark, str(data_dir / "sf0.1"), tmp_path)
        .toArrow()
        .to_pandas()
    )
    n_failures = scored.failed.sum()
    n_successes = (~scored.failed).sum()
    auc = (
        scored.risk.rank()[scored.failed].mean() - (n_failures + 1) / 2
    ) / n_successes
    assert auc >= 0.7 and scored.risk.between(0, 1).all()
    report = Warehouse(spark, tmp_path).table("failure_risk_report").read().first()
    assert report.area_under_curve == pytest.approx(auc, abs=0.01)
    # This fit takes about 80 iterations to converge.
    assert report.n_iterations > 40


def test_duration_forecast_beats_median_baseline(spark, data_dir):
    predictions = to_sorted_rows(
        learning.duration_forecast(spark, str(data_dir / "sf0.01"))
    )
    holdout_ids = {row[0] for row in predictions}
    median_duration = median(
        row["duration_ns"] / 1e9
        for row in read_tables(data_dir / "sf0.01")["executions"]
        if row["status"] == "SUCCEEDED"
        and row["duration_ns"]
        and row["execution_id"] not in holdout_ids
    )
    error = mean(
        abs(math.log(predicted / actual)) for _, actual, predicted in predictions
    )
    assert error <= 0.75 * mean(
        abs(math.log(median_duration / actual)) for _, actual, _ in predictions
    )


def test_holdout_labels_do_not_leak_into_model(spark, data_dir, tmp_path):
    tables = read_tables(data_dir / "sf0.001")
    cutoff = max(
        row["ended_at"] for row in tables["executions"] if not row["is_streaming"]
    ) - timedelta(days=7)
    before = to_sorted_rows(
        learning.failure_risk(spark, write_input_tables(tmp_path / "a", **tables)),
        "execution_id",
        "risk",
    )
    for row in tables["executions"]:
        if row["ended_at"] > cutoff:
            row.update(status="FAILED", duration_ns=1)
    after = to_sorted_rows(
        learning.failure_risk(spark, write_input_tables(tmp_path / "b", **tables)),
        "execution_id",
        "risk",
    )
    assert dict(after) == pytest.approx(dict(before))


def test_owner_suggestions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    suggestions = to_sorted_rows(
        learning.owner_suggestions(spark, str(data_dir / "sf0.01"))
    )
    assert (
        mean(known == suggested for _, known, suggested, _ in suggestions if known)
        >= 0.65
    )
    assert (
        mean(
            suggested is not None for _, known, suggested, _ in suggestions if not known
        )
        >= 0.9
    )
    assert all(0 <= confidence <= 1 for *_, confidence in suggestions)

    tables = read_tables(data_dir / "sf0.01")
    min(tables["catalog_tables"], key=lambda table: table["table_id"])["owner"] = (
        "someone else"
    )
    assert (
        to_sorted_rows(
            learning.owner_suggestions(spark, write_input_tables(tmp_path, **tables))
        )[0][2:]
        == suggestions[0][2:]
    )


def test_domains_have_high_modularity(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    domain_by_table = {
        row[:2]: row[2:4]
        for row in to_sorted_rows(learning.data_domains(spark, input_dir))
    }
    edges = to_sorted_rows(run_sql("dataset_edges", input_dir))
    table_edges = {
        frozenset((row[:2], row[2:4]))
        for row in edges
        if {row[0], row[2]} <= {"hive_table", "spark_table"}
    }
    assert set(domain_by_table) == set().union(*table_edges)
    volumes = Counter(domain_by_table[table] for edge in table_edges for table in edge)
    intra_domain_ratio = mean(
        domain_by_table[a] == domain_by_table[b] for a, b in table_edges
    )
    assert (
        intra_domain_ratio
        - sum((volume / (2 * len(table_edges))) ** 2 for volume in volumes.values())
        >= 0.65
    )


def test_shared_input_table_does_not_merge_domains(spark, tmp_path):
    edges = [
        (f"{team}{a}", f"{team}{b}")
        for team in "pqrs"
        for a, b in combinations(range(6), 2)
    ]
    edges += [("calendar", f"{team}0") for team in "pqrs"]
    executions = [
        make_execution(n, out_table=target) for n, (_, target) in enumerate(edges)
    ]
    nodes = [leaf(n, source) for n, (source, _) in enumerate(edges)]
    result = learning.data_domains(
        spark, write_input_tables(tmp_path, executions=executions, plan_nodes=nodes)
    )
    members = to_sorted_rows(result, "qualified_name", "domain_qn")
    team_domains = {
        (table[-2], domain) for table, domain in members if table[-1].isdigit()
    }
    assert len(team_domains) == len({domain for _, domain in team_domains}) == 4


def test_anomalous_read_and_export_rank_highest(spark, tmp_path):
    executions, nodes = [], []

    def add_execution(day: int, team: str, db: str, table: str, **columns) -> None:
        execution_id = len(executions)
        executions.append(
            make_execution(
                execution_id,
                ended_at=timestamp_at(day * SECONDS_PER_DAY),
                exec_user=team,
                app_name=team,
                **columns,
            )
        )
        files = [f"/landing/{team}/dt={day}/part-{execution_id}.csv"]
        nodes.extend(
            [
                leaf(execution_id, table, db=db),
                leaf(
                    execution_id, None, 2, leaf_kind="FileRelation", input_files=files
                ),
            ]
        )

    for day in range(20):
        for team in ("sales", "payroll"):
            add_execution(day, team, team, "facts", command=None)
    add_execution(5, "sales", "sales", "targets", command=None)
    add_execution(9, "sales", "payroll", "facts", command=None)
    add_execution(
        12,
        "payroll",
        "payroll",
        "facts",
        command="InsertIntoHiveDirCommand",
        out_path="s3a://elsewhere/dump",
    )
    ranked = learning.unusual_access(
        spark, write_input_tables(tmp_path, executions=executions, plan_nodes=nodes)
    )
    assert to_sorted_rows(ranked, "place", "exec_user", "access", "qualified_name") == [
        (1, "payroll", "export", "s3a://elsewhere/dump"),
        (2, "sales", "read", "app.payroll.facts"),
        (3, "sales", "read", "app.sales.targets"),
    ]


def test_suggestions_recover_edges_of_held_out_plans(spark, data_dir, tmp_path):
    edge_columns = ("process_qn", "input_type", "input_qn", "output_type", "output_qn")
    tables = read_tables(data_dir / "sf0.01")
    tables["plan_nodes"] = [
        node for node in tables["plan_nodes"] if node["execution_id"] // 4 % 8
    ]
    input_dir = write_input_tables(tmp_path, **tables)
    true_edges = set(
        to_sorted_rows(run_sql("lineage_edges", data_dir / "sf0.01"), *edge_columns)
    )
    missing_edges = true_edges - set(
        to_sorted_rows(run_sql("lineage_edges", input_dir), *edge_columns)
    )
    holdout_processes = {row[0] for row in missing_edges}
    suggested = {
        row
        for row in to_sorted_rows(
            learning.lost_lineage_suggestions(spark, input_dir), *edge_columns
        )
        if row[0] in holdout_processes
    }
    recoverable_edges = {row for row in missing_edges if not row[1].endswith("_path")}
    assert len(suggested & missing_edges) >= 0.95 * len(suggested)
    assert len(suggested & recoverable_edges) >= 0.9 * len(recoverable_edges)


def test_rare_input_suggestion_depends_only_on_min_confidence(spark, tmp_path):
    executions = [make_execution(n, out_table="report") for n in range(31)]
    nodes = [leaf(n, "rare" if n < 3 else "usual") for n in range(30)]
    input_dir = write_input_tables(
        tmp_path,
        executions=executions,
        plan_nodes=[node | {"parent_id": None} for node in nodes],
    )

    def get_suggested_inputs(min_confidence: float) -> list[tuple]:
        return to_sorted_rows(
            learning.lost_lineage_suggestions(spark, input_dir, min_confidence),
            "input_qn",
        )

    assert get_suggested_inputs(0.5) == [("app.db.usual",)]
    assert get_suggested_inputs(0.05) == [("app.db.rare",), ("app.db.usual",)]
