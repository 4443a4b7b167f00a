"""Extract the main text of web pages by labelling each page's blocks with a minimum cut.

A logistic classifier gives the cost of labelling a block as content or boilerplate; these costs are its
terminal capacities. Adjacent and sibling blocks incur a smoothness penalty for different labels, which is
higher the closer they are in the DOM tree. This keeps a short line or single link inside an article and drops
an isolated sentence among menus. Pages are independent, so the job runs in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import exp, log1p, log2

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from wardline.llm.corpus import empty_if_null, configure_workers
from wardline.llm.html_blocks import Block, Element, parse_blocks
from wardline.llm.min_cut import min_cut_source_side
from wardline.sources.scratch import materialize

_SENTENCE_ENDS = tuple('.!?…。！？"”»)')
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())

_FEATURES = (
    "length",
    "ends_sentence",
    "prose_tag",
    "linked",
    "in_article",
    "beside_article",
    "furniture",
)

# Capacities are integers in hundredths of a nat, which keeps the max-flow computation exact.
_COST_UNITS_PER_NAT = 100

# Elements this many steps apart in the tree count as unrelated.
_MAX_TREE_DISTANCE = 8


@dataclass(frozen=True)
class Weights:
    """Feature coefficients for a block's log-odds of being content, and smoothness penalties between neighbours."""

    bias: float = -1.6
    length: float = 1.0
    ends_sentence: float = 0.6
    prose_tag: float = 0.8
    linked: float = -5.0
    in_article: float = 3.5
    beside_article: float = -4.0
    furniture: float = -14.0
    adjacency: float = 1.2
    same_parent: float = 0.4

    def log_odds(self, features: dict[str, float]) -> float:
        return self.bias + sum(
            getattr(self, name) * value for name, value in features.items()
        )


def extract_main_text(pages: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Replace the `html` column of `pages` with the `text` of its content blocks and its length, `n_chars`.

    Blocks keep their order and are separated by a blank line. A null or empty page, or one without content,
    yields an empty string. All rows and other columns are preserved; existing `text` and `n_chars` are overwritten.
    """
    configure_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, weights) for html in _decode_texts(htmls)], pa.string()
        )

    texts = pages.withColumn("text", extract_text(empty_if_null("html"))).drop("html")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def fit_weights(
    pages: DataFrame, base_weights: Weights = Weights(), reg_param: float = 1e-3
) -> Weights:
    """Fit the classifier by logistic regression on pages with `html` and ground-truth main `text`.

    A block is labelled as content if it equals one of the text's blocks. Pages with null text are skipped.
    Smoothness penalties come from `base_weights`, which is returned unchanged unless both labels occur.
    """
    configure_workers(pages.sparkSession)

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, text in zip(
                _decode_texts(batch["html"]), _decode_texts(batch["text"]), strict=True
            ):
                blocks, content_texts = parse_blocks(html), set(text.split("\n\n"))
                values = [
                    [float(features[name]) for name in _FEATURES]
                    for features in _extract_features(blocks)
                ]
                if blocks:
                    yield pa.record_batch(
                        {
                            "values": values,
                            "label": [
                                int(block.text in content_texts) for block in blocks
                            ],
                        }
                    )

    labelled_pages = pages.where("text is not null").select(
        empty_if_null("html").alias("html"), "text"
    )
    examples = materialize(
        labelled_pages.mapInArrow(label_blocks, "values array<double>, label long")
    )
    if examples.select("label").distinct().count() < 2:
        return base_weights
    regression = LogisticRegression(regParam=reg_param, standardization=False)
    model = regression.fit(
        examples.withColumn("features", array_to_vector(col("values")))
    )
    return replace(
        base_weights,
        bias=model.intercept,
        **dict(zip(_FEATURES, model.coefficients.toArray(), strict=True)),
    )


def main_text(html: str, weights: Weights = Weights()) -> str:
    """Extract one page's main text. Blocks on the cut's source side are content; others incur the boilerplate cost."""
    blocks = parse_blocks(html)
    logits = [weights.log_odds(features) for features in _extract_features(blocks)]
    boilerplate_costs = [_neg_log_probability(-logit) for logit in logits]
    content_costs = [_neg_log_probability(logit) for logit in logits]
    content_indexes = min_cut_source_side(
        boilerplate_costs, content_costs, _smoothness_edges(blocks, weights)
    )
    return "\n\n".join(blocks[index].text for index in content_indexes)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        text.as_py().decode(errors="replace") for text in texts.cast(pa.large_binary())
    )


def _extract_features(blocks: list[Block]) -> Iterator[dict[str, float]]:
    """Yield the `_FEATURES` values for each block of a page."""
    has_article_markup = _has_article_markup(blocks)
    for block in blocks:
        article_fraction = block.share("article")
        yield {
            "length": min(log2(1 + len(block.text) / 40), 3),
            "ends_sentence": block.text.endswith(_SENTENCE_ENDS),
            "prose_tag": block.element.tag in _PROSE_TAGS,
            "linked": block.share("link"),
            "in_article": article_fraction,
            "beside_article": (has_article_markup and block.element.tag != "h1")
            * (1 - article_fraction),
            "furniture": block.share("furniture") ** 2,
        }


def _has_article_markup(blocks: list[Block]) -> bool:
    """Check whether the markup identifies the article body. Marking only a byline or teaser is not enough."""
    candidates = [block for block in blocks if not block.element.furniture]
    article_chars = sum(
        len(block.text) for block in candidates if block.element.article
    )
    return 4 * article_chars > sum(
        len(block.text) * (1 - block.share("link")) for block in candidates
    )


def _neg_log_probability(log_odds: float) -> int:
    """Convert log-odds to a negative log probability in integer cost units."""
    return round(_COST_UNITS_PER_NAT * log1p(exp(-log_odds)))


def _smoothness_edges(
    blocks: list[Block], weights: Weights
) -> Iterator[tuple[int, int, int]]:
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            proximity = 2 / max(
                _tree_distance(blocks[index - 1].element, block.element), 2
            )
            yield index - 1, index, round(
                _COST_UNITS_PER_NAT * weights.adjacency * proximity**2
            )
        if block.element.parent in last_child:
            yield last_child[block.element.parent], index, round(
                _COST_UNITS_PER_NAT * weights.same_parent
            )
        last_child[block.element.parent] = index


def _tree_distance(a: Element, b: Element) -> int:
    steps = 0
    while a is not b and steps < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
        steps += 1
    return steps
