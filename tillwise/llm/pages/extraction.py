"""Train the block classifier on labelled pages and use it to extract each page's main text."""

from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.common.batches import Columns, map_batches
from tillwise.llm.common.sampling import take_sample
from tillwise.llm.common.storage import store
from tillwise.llm.pages.blocks import read_page
from tillwise.llm.pages.crf import LinearChainCRF
from tillwise.llm.pages.features import block_features
from tillwise.llm.pages.labelling import label_by_markup

BLOCKS_PER_CHAIN = 48
UNTRAINED_MODEL = LinearChainCRF({}, [[0.0, 0.0], [0.0, 0.0]])


def _build_chains(batch: pa.RecordBatch) -> Columns:
    chains = {"features": [], "labels": []}
    for html, main_blocks in zip(
        batch["html"].to_pylist(), map(set, batch["main_blocks"].to_pylist())
    ):
        features = [sorted(names) for names in block_features(read_page(html))]
        labels = [index in main_blocks for index in range(len(features))]
        for start in range(0, len(features), BLOCKS_PER_CHAIN):
            chains["features"].append(features[start : start + BLOCKS_PER_CHAIN])
            chains["labels"].append(labels[start : start + BLOCKS_PER_CHAIN])
    return chains


def train_extractor(
    labelled_pages: DataFrame, max_chains: int = 2000, seed: int = 42
) -> LinearChainCRF:
    """Fit the model on pages with `html` and `main_blocks`, the zero-based indices of their main `leaf_blocks`.

    Pages are split into chains of `BLOCKS_PER_CHAIN` blocks, and at most `max_chains` are collected to the driver.
    Rows containing nulls are dropped. Raises ValueError if there are no blocks to train on.
    """
    schema = "features array<array<string>>, labels array<boolean>"
    chains = store(
        map_batches(
            labelled_pages.select("html", "main_blocks").dropna(), _build_chains, schema
        )
    )
    sample = take_sample(chains, max_chains, seed).toArrow().to_pydict()
    return LinearChainCRF.fit(list(zip(sample["features"], sample["labels"])))


def leaf_blocks(pages: DataFrame) -> DataFrame:
    """Return each `page_id` with the text of its `blocks`, for manual labelling."""

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        block_texts = [
            [block.text for block in read_page(html).blocks]
            for html in batch["html"].to_pylist()
        ]
        return {"page_id": batch["page_id"], "blocks": block_texts}

    return map_batches(
        pages.select("page_id", "html"),
        parse_batch,
        "page_id long, blocks array<string>",
    )


def _extract_batch(batch: pa.RecordBatch, model: LinearChainCRF) -> Columns:
    columns = {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "text": [],
        "n_blocks": [],
        "n_main_blocks": [],
    }
    for page in map(read_page, batch["html"].to_pylist()):
        labels = model.decode(block_features(page))
        columns["text"].append(
            " ".join(block.text for block in compress(page.blocks, labels))
        )
        columns["n_blocks"].append(len(labels))
        columns["n_main_blocks"].append(sum(labels))
    return columns | {"n_chars": [len(text) for text in columns["text"]]}


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF | None = None
) -> DataFrame:
    """Return `page_id`, `url`, the main `text`, `n_chars`, `n_blocks` and `n_main_blocks` for each input row.

    Blocks classified as main content are joined in page order with single spaces. If no model is given, one is
    trained on `label_by_markup(pages)`. Null or empty HTML and boilerplate-only pages produce an empty string.
    Pages are parsed in full regardless of length or nesting depth. Duplicate rows and rows with a null id or URL
    are preserved. Other columns are ignored, and empty input produces an empty DataFrame.
    """
    pages = pages.select("page_id", "url", "html")
    if model is None:
        model = (
            UNTRAINED_MODEL
            if pages.isEmpty()
            else train_extractor(label_by_markup(pages))
        )
    schema = "page_id long, url string, text string, n_chars long, n_blocks long, n_main_blocks long"
    return map_batches(pages, partial(_extract_batch, model=model), schema)
