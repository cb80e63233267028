"""Main text extraction from web pages using a conditional random field over their leaf blocks.

A block's features come from its text and from the tags, classes and ids of its ancestors, and
neighbouring blocks are labelled jointly. The model is fitted on a bounded sample and applied to
every page without a shuffle.
"""

from __future__ import annotations

import json
import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from softbins.llm.crf import ChainModel, fit_chain_model
from softbins.llm.page_blocks import ARTICLE, CONTENT, HEADINGS, Block, leaf_blocks
from softbins.llm.page_features import block_features
from softbins.llm.page_layouts import generate_synthetic_page
from softbins.llm.rows import text_or_empty
from softbins.llm.tasks import map_column, map_partitions
from softbins.operators.pinned import materialize

# Training pages are split into chains of at most this many blocks.
_CHAIN_BLOCKS = 48
# Many features are highly correlated, and strong regularization spreads the weight across them.
_L2_PENALTY = 1.5
_LABELLED_PAGE_SCHEMA = pa.schema({"html": pa.string(), "text": pa.string()})


def extract_main_text(
    pages: DataFrame, model: ChainModel, html: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the article's blocks in page order, one per line.

    Character references are decoded, and whitespace within a block collapses to one space. Pages
    are parsed in full regardless of length, depth or malformed markup. All rows are preserved,
    including duplicates. A null or empty page, or one without an article, gets an empty string.
    """

    def extract_page(page: str) -> str:
        blocks = leaf_blocks(page)
        return "\n".join(
            block.text
            for block in compress(blocks, model.decode(block_features(blocks)))
        )

    def extract_batch(column: pa.Array) -> pa.Array:
        return pa.array(map(extract_page, _decode_strings(column)), pa.string())

    return pages.withColumn(
        "text", map_column(text_or_empty(html), extract_batch, "string")
    )


def fit_extractor(
    labelled: DataFrame, html: str = "html", text: str = "text", max_chains: int = 2000
) -> ChainModel:
    """Fit the extractor on pages labelled with their main text, one block per line.

    Executors split the pages into chains of up to 48 blocks, and up to ``max_chains`` distinct
    chains are sampled by hash for training. If there are no chains, the model extracts nothing.
    """

    def build_chains(page: str, main_text: str) -> Iterator[bytes]:
        blocks = leaf_blocks(page)
        line_counts = Counter(" ".join(s.split()) for s in main_text.split("\n"))
        labels = {}
        # If boilerplate duplicates a line of the article, label the block that looks least like boilerplate.
        for i, block in sorted(
            enumerate(blocks), key=lambda entry: _boilerplate_signals(entry[1])
        ):
            labels[i] = line_counts[block.text] > 0
            line_counts[block.text] -= 1
        # Neighbouring blocks share most features, so compress each chain for transfer.
        for chain in batched(
            ((names, labels[i]) for i, names in enumerate(block_features(blocks))),
            _CHAIN_BLOCKS,
        ):
            yield zlib.compress(json.dumps(chain).encode())

    def to_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(_decode_strings(batch["html"]), _decode_strings(batch["text"]))
            yield pa.record_batch(
                {
                    "chain": pa.array(
                        [chain for pair in pairs for chain in build_chains(*pair)],
                        pa.binary(),
                    )
                }
            )

    pages = labelled.select(
        text_or_empty(html).alias("html"), text_or_empty(text).alias("text")
    )
    chains = materialize(map_partitions(pages, to_chains, "chain binary")).df
    features = []
    labels = []
    for row in sorted(_sample_by_hash(chains, max_chains).collect()):
        chain = json.loads(zlib.decompress(row.chain))
        features.append([list(map(sys.intern, names)) for names, _ in chain])
        labels.append([label for _, label in chain])
    return fit_chain_model(features, labels, _L2_PENALTY)


def label_pages(
    pages: DataFrame, html: str = "html", max_pages: int = 200, n_variations: int = 1600
) -> DataFrame:
    """Generate ``html, text`` training examples for ``fit_extractor`` when no manual labels are available.

    Up to ``max_pages`` distinct pages are sampled by hash, and those with a single, boilerplate-free
    ``<article>`` are labelled with its text. About ``n_variations`` additional synthetic pages reuse
    the sampled words in other layouts.
    """
    sample = materialize(
        _sample_by_hash(pages.select(text_or_empty(html).alias("html")), max_pages)
    )
    variations_per_page = -(-n_variations // max(sample.n_rows, 1))

    def generate_examples(page: str, seed: int) -> Iterator[tuple[str, str]]:
        blocks = leaf_blocks(page)
        if article := _clean_article_blocks(blocks):
            yield page, "\n".join(block.text for block in article)
        if words := [
            word for block in blocks for word in block.text.split() if len(word) < 30
        ]:
            yield from (
                generate_synthetic_page(words, seed + n)
                for n in range(variations_per_page)
            )

    def to_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, seed in zip(
                _decode_strings(batch["html"]), batch["seed"].to_pylist()
            ):
                rows = [
                    dict(zip(_LABELLED_PAGE_SCHEMA.names, example))
                    for example in generate_examples(page, seed)
                ]
                yield pa.RecordBatch.from_pylist(rows, _LABELLED_PAGE_SCHEMA)

    return map_partitions(
        sample.df.withColumn("seed", xxhash64("html")),
        to_examples,
        "html string, text string",
    )


def _clean_article_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks of a page's ``<article>``, or ``[]`` if there are several or it may contain boilerplate."""
    article_blocks = [block for block in blocks if ARTICLE in block.box.tags]
    nearest_hinted = {next(block.box.hinted()) for block in article_blocks}
    is_clean = (
        len(nearest_hinted) == 1
        and nearest_hinted.pop().tag == ARTICLE
        and article_blocks[0].box.tag in HEADINGS
    )
    return article_blocks if is_clean else []


def _boilerplate_signals(block: Block) -> tuple[int, float]:
    nearest = next(block.box.hinted(), None)
    return (
        1
        if nearest is None
        else 2 * all(hint.landmark not in CONTENT for hint in nearest.hints)
    ), block.link_share


def _decode_strings(column: pa.Array) -> Iterator[str]:
    return (
        content.decode("utf-8-sig", "replace")
        for content in column.cast(pa.binary()).to_pylist()
    )


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the distinct rows with the lowest hashes. Only the hashes are ranked, so few full rows are shuffled."""
    row_hash = xxhash64(*df.columns)
    cutoff = (
        df.select(row_hash.alias("ticket"))
        .distinct()
        .orderBy("ticket")
        .limit(sample_size)
        .agg(F.max("ticket"))
        .first()[0]
    )
    return df.filter(row_hash <= cutoff).distinct()
