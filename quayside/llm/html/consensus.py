"""Extract each page's main text using a per-host consensus on the content container.

A single page can be misleading because its article may be shorter than a sidebar. Pages on a host share templates, so
each page votes for the path of its best container, Spark counts the votes per host, and a second pass extracts text
using the winning paths. Only votes are shuffled, after map-side aggregation.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    lower,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from quayside.llm.common.frames import (
    map_text_batches,
    text_or_empty,
    scratch_workspace,
)
from quayside.llm.html.page import Page
from quayside.sources.scratch import materialize

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.25,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return `page_id`, `url`, and the `path` and `text` of the main container in each row's `html`.

    A path wins with at least `min_votes` and `min_share` of its host's votes. A page uses its own best path if it won,
    otherwise the top-voted winner where it has text, and falls back to its own best path. Menus, headers, footers,
    sidebars, notices, ads, forms and comments are excluded. Character references are decoded, whitespace in a block
    collapses to one space, and blocks are joined with newlines; `<br>` ends a block.

    Null, empty or boilerplate-only HTML yields a null path and empty text. Pages whose URL is null or has no host are
    evaluated independently. Every row votes and gets its own result, including duplicates and rows with a null id.
    Ties go to the earlier container and the lexicographically smaller path. Other columns are ignored.
    """
    host = regexp_extract(lower(text_or_empty("url")), _HOST, 1)
    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    df = df.withColumn("host", host)
    with scratch_workspace(pages.sparkSession):
        winners = materialize(
            _find_consensus_paths(df.filter(col("host") != ""), min_votes, min_share)
        )
    schema = "page_id long, url string, path string, text string"
    return map_text_batches(
        _join_consensus_paths(df, winners, max_broadcast_bytes),
        _extract_batch,
        schema,
        "html",
    )


def _find_consensus_paths(
    pages: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return the winning `paths` for each `host`, sorted by descending vote count."""
    return (
        map_text_batches(
            pages.select("host", "html"),
            _vote_for_paths,
            "host string, path string",
            "html",
        )
        .groupBy("host", "path")
        .agg(count("path").alias("votes"))
        # Merge paths below `min_votes` so a host's window partition stays small even if every page has a unique path.
        .groupBy("host", when(col("votes") >= min_votes, col("path")).alias("path"))
        .agg(F.sum("votes").alias("votes"))
        .withColumn(
            "needed", min_share * F.sum("votes").over(Window.partitionBy("host"))
        )
        .filter(col("path").isNotNull() & (col("votes") >= col("needed")))
        .groupBy("host")
        .agg(
            sort_array(collect_list(struct(-col("votes"), "path")))["path"].alias(
                "paths"
            )
        )
    )


def _join_consensus_paths(
    pages: DataFrame, winners: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Use a broadcast join if `winners` is small enough, otherwise a sort-merge join so AQE can split skewed hosts."""
    size_bytes = (
        winners.agg(F.sum(octet_length(concat_ws(" ", "host", "paths")) + 64)).first()[
            0
        ]
        or 0
    )
    return pages.join(
        (
            broadcast(winners)
            if size_bytes <= max_broadcast_bytes
            else winners.hint("merge")
        ),
        "host",
        "left",
    )


def _vote_for_paths(batch: pa.RecordBatch) -> dict:
    best_containers = (
        Page(html).best_container() for html in batch["html"].to_pylist()
    )
    paths = [container and container.path() for container in best_containers]
    return {"host": batch["host"], "path": pa.array(paths, pa.string())}


def _extract_batch(batch: pa.RecordBatch) -> dict:
    results = map(
        _extract_page_text, batch["html"].to_pylist(), batch["paths"].to_pylist()
    )
    paths, texts = (pa.array(values, pa.string()) for values in zip(*results))
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "path": paths,
        "text": texts,
    }


def _extract_page_text(html: str, winners: list[str] | None) -> tuple[str | None, str]:
    page = Page(html)
    if not (best_container := page.best_container()):
        return None, ""
    best_path, winners = best_container.path(), winners or []
    # A host may have several templates. Nested winning paths belong to the same one, so prefer the higher-voted path.
    candidates = [
        path
        for path in winners
        if best_path not in winners
        or _is_within_path(path, best_path)
        or _is_within_path(best_path, path)
    ]
    return next(
        (
            (path, text)
            for path in [*candidates, best_path]
            if (text := page.text_at(path))
        ),
        (None, ""),
    )


def _is_within_path(path: str, ancestor: str) -> bool:
    return f"{path} > ".startswith(f"{ancestor} > ")
