"""Extract the main text of web pages, choosing the content container by per-host consensus.

Scoring a single page is unreliable: its article may be shorter than its comments. Instead, each page votes
for the DOM path (tags and classes) of its best container, and each host's winning paths are then
applied to all of its pages.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions import exprs
from lineweave.llm.batches import Batches, frugal
from lineweave.llm.corpus import sanitize_utf8, materialize, apply_session_defaults
from lineweave.llm.html_containers import Page, get_element_path
from lineweave.plans.joins import join_without_broadcast, join_skewed_to_aggregate
from lineweave.plans.staging import scratch_scope

MIN_VOTE_SHARE = 0.3
MIN_VOTES = 2
BROADCAST_BYTES = 16 << 20

# A loose path collects the votes of every exact path it matches, so require a clear margin for it to rank first.
_LOOSE_DISCOUNT = 0.7
_HOST = "lower(regexp_extract(trim(url), '^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)', 1))"


def extract_main_text(
    pages: DataFrame,
    consensus: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Extract the main ``text`` and a ``by_consensus`` flag from rows of ``page_id``, ``url`` and ``html``.

    The text has one line per block, with character references decoded and whitespace collapsed. It comes
    from the first of the host's paths that matches the page, falling back to the page's own best container.
    ``consensus`` is the output of ``find_consensus_paths``, computed from ``pages`` by default. It is broadcast
    if it fits in ``broadcast_bytes``; otherwise the pages are shuffled, and Spark splits skewed host partitions.

    Returns one row per input row, including duplicates and rows without an id or URL. Null, empty or
    boilerplate-only HTML produces an empty string. Pages are parsed in full regardless of length or depth.
    Score ties go to the first container. Extra columns are ignored.
    """
    consensus = (
        find_consensus_paths(pages) if consensus is None else consensus
    ).select("host", "paths")
    (estimated_bytes,) = consensus.agg(
        F.expr("nvl(sum(64 + octet_length(to_json(struct(host, paths)))), 0)")
    ).first()
    if estimated_bytes <= broadcast_bytes:
        joined = _prepare_pages(pages).join(F.broadcast(consensus), "host", "left")
    else:
        joined = join_without_broadcast(
            _prepare_pages(pages), consensus, "host", "left"
        )
    return joined.mapInArrow(
        _extract_text_batches,
        "page_id long, url string, text string, by_consensus boolean",
    )


def find_consensus_paths(
    pages: DataFrame, min_vote_share: float = MIN_VOTE_SHARE, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the ``paths`` per ``host`` that meet both ``min_votes`` and ``min_vote_share``, highest ranked first."""
    with scratch_scope(pages.sparkSession) as keep:
        pages_with_host = (
            _prepare_pages(pages).where("host != ''").select("host", "html")
        )
        votes = pages_with_host.mapInArrow(
            _emit_path_votes, "host string, loose boolean, steps array<string>"
        )
        vote_counts = materialize(
            votes.groupBy("host", "loose", "steps").agg(*exprs("count(*) AS votes"))
        )
        host_totals = (
            vote_counts.where("loose")
            .groupBy("host")
            .agg(*exprs("sum(votes) AS voters"))
        )
        scored_path_expr = f"struct(IF(loose, {_LOOSE_DISCOUNT}D, 1) * votes / voters AS strength, loose, steps)"
        consensus = (
            join_skewed_to_aggregate(
                vote_counts.where(f"votes >= {min_votes}"), host_totals, "host"
            )
            .where(f"votes >= {min_vote_share} * voters")
            .groupBy("host")
            .agg(
                *exprs(f"sort_array(collect_list({scored_path_expr}), false) AS paths")
            )
        )
        return keep(materialize(consensus))


def _prepare_pages(pages: DataFrame) -> DataFrame:
    return apply_session_defaults(pages).selectExpr(
        "bigint(page_id) page_id",
        "url",
        f"{_HOST} host",
        f"{sanitize_utf8('html')} html",
    )


@frugal
def _emit_path_votes(batches: Batches) -> Batches:
    schema = pa.schema(
        {"host": pa.string(), "loose": pa.bool_(), "steps": pa.list_(pa.string())}
    )
    for batch in batches:
        votes = [
            {
                "host": row["host"],
                "loose": loose,
                "steps": get_element_path(best, loose),
            }
            for row in batch.to_pylist()
            if (best := Page(row["html"]).best_container()) and best.parent
            for loose in (False, True)
        ]
        yield pa.RecordBatch.from_pylist(votes, schema)


@frugal
def _extract_text_batches(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        texts, by_consensus = zip(
            *map(
                _extract_page_text,
                batch["html"].to_pylist(),
                batch["paths"].to_pylist(),
            )
        )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "by_consensus": by_consensus,
            }
        )


def _extract_page_text(html: str, paths: list[dict] | None) -> tuple[str, bool]:
    page = Page(html)
    for path in paths or []:
        if containers := page.containers_at(path["steps"], path["loose"]):
            return page.text_of(containers), True
    best = page.best_container()
    return page.text_of([best] if best else []), False
