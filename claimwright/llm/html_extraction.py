"""Extract a page's main text with a linear-chain conditional random field (CRF) over its leaf blocks.

Each block is classified as main content or not from its ancestors, its text and its neighbours' labels.
Training data is augmented with four views of each labelled page: the original, then with the article, main and
boilerplate markup progressively removed. This lets well-marked-up pages also train the model for pages without
semantic markup.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.batches import collect_sample, flat_map, per_row, python_values
from claimwright.llm.chains import ChainBatch
from claimwright.llm.html_blocks import (
    HEADING_TAGS,
    IN_ARTICLE,
    IN_MAIN,
    LANDMARK_TAGS,
    UNMARKED,
    TextBlock,
    parse_text_blocks,
    find_article_element,
)
from claimwright.llm.optimize import minimize
from claimwright.llm.starter_pages import generate_starter_pages

_ALL_MARKUP, _NO_ARTICLE, _FURNITURE_ONLY, _NO_MARKUP = _VIEWS = range(4)
_MAX_LANDMARK_BY_VIEW = {
    _ALL_MARKUP: IN_ARTICLE,
    _NO_ARTICLE: IN_MAIN,
    _FURNITURE_ONLY: UNMARKED,
    _NO_MARKUP: UNMARKED,
}
_ZONE_BY_LANDMARK = {IN_ARTICLE: "article", IN_MAIN: "main", UNMARKED: "unmarked"}
_NUM_LABELS = 2
_L2_PENALTY = 1.0
# Training takes as many steps as the longest chain has blocks, so long pages are split into chunks.
_TRAINING_CHUNK_SIZE = 64

_EXAMPLE_SCHEMA = "features array<string>, joined array<boolean>, labels array<boolean>"


@dataclass(frozen=True)
class ExtractionModel:
    """CRF parameters: feature weights for the "main" label, and ``transitions[same_container, from, to]``."""

    weights: dict[str, float]
    transitions: np.ndarray


def _assign_zones(blocks: Sequence[TextBlock], view: int = _ALL_MARKUP) -> list[str]:
    """Assign each block to a page zone based on its ancestors' markup."""
    boilerplate_flags = [
        view != _NO_MARKUP and block.element.furniture is not None for block in blocks
    ]
    landmarks = [
        min(block.element.landmark, _MAX_LANDMARK_BY_VIEW[view]) for block in blocks
    ]
    top_landmark = max(
        (
            landmark
            for landmark, is_boilerplate in zip(landmarks, boilerplate_flags)
            if not is_boilerplate
        ),
        default=UNMARKED,
    )
    return [
        (
            "furniture"
            if is_boilerplate
            else (
                _ZONE_BY_LANDMARK[top_landmark]
                if landmark == top_landmark
                else "outside"
            )
        )
        for landmark, is_boilerplate in zip(landmarks, boilerplate_flags)
    ]


def _same_container_flags(blocks: Sequence[TextBlock]) -> list[bool]:
    containers = [block.container for block in blocks]
    return [
        container == previous
        for container, previous in zip(containers, [None, *containers])
    ]


def extract_block_features(
    blocks: Sequence[TextBlock], view: int = _ALL_MARKUP
) -> Iterator[str]:
    """Yield a space-separated string of feature names for each block."""
    prose_chars: Counter[int] = Counter()
    first_block_types: dict[int, str] = {}
    for block in blocks:
        prose_chars[block.container] += block.prose
        first_block_types.setdefault(
            block.container,
            block.element.tag if block.element.tag in HEADING_TAGS else "text",
        )
    article = find_article_element(blocks)
    densest_container = max(prose_chars, key=prose_chars.get, default=None)
    total_chars = prose_chars.total() + 1
    position = "before"
    for index, (block, zone) in enumerate(zip(blocks, _assign_zones(blocks, view))):
        tag = block.element.tag
        ancestry = block.element.ancestry
        container = block.container
        if view != _ALL_MARKUP and zone != "furniture" and ancestry & LANDMARK_TAGS:
            tag = "div" if tag in LANDMARK_TAGS else tag
            ancestry = ancestry - LANDMARK_TAGS | {"div"}
        if container == densest_container:
            position = "after"
        in_article = (
            article.start <= index < article.end
            if article and article.end - article.start < len(blocks)
            else None
        )
        yield (
            f"zone={zone} tag={'heading' if tag in HEADING_TAGS else tag} in={' in='.join(sorted(ancestry))}"
            f" length={min(len(block.text).bit_length(), 10)} links={round(3 * block.link_share)}"
            f" sentence={block.text[-1] in '.!?。'} story={in_article}"
            f" opening={first_block_types[container]},{min(prose_chars[container].bit_length() // 4, 2)}"
            f" place={'densest' if container == densest_container else position} prose={5 * prose_chars[container] // total_chars}"
        )


def _find_marked_blocks(html: str | None) -> list[int] | None:
    return [
        index
        for index, zone in enumerate(_assign_zones(parse_text_blocks(html)))
        if zone in ("article", "main")
    ] or None


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block with its ``page_id``, ``block`` index and ``text``, for manual labelling."""
    list_blocks = per_row(
        lambda html: enumerate(block.text for block in parse_text_blocks(html))
    )
    return flat_map(pages, ["html"], list_blocks, "block int, text string", ["page_id"])


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html`` and ``main_blocks``: the indices of blocks marked up as the article, or null if none are."""

    @F.arrow_udf("array<int>")
    def find_main_blocks(htmls: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_find_marked_blocks, python_values(htmls))), pa.list_(pa.int32())
        )

    return pages.select("html", find_main_blocks("html").alias("main_blocks"))


def _generate_examples(
    html: str | None, main_blocks: list[int] | None
) -> Iterator[tuple]:
    if main_blocks is None:
        return
    blocks = parse_text_blocks(html)
    main_indices = set(main_blocks)
    labels = [index in main_indices for index in range(len(blocks))]
    for view in _VIEWS:
        for chunk in batched(
            zip(
                extract_block_features(blocks, view),
                _same_container_flags(blocks),
                labels,
            ),
            _TRAINING_CHUNK_SIZE,
        ):
            yield tuple(zip(*chunk))


def _fit_crf(examples: Sequence[tuple]) -> ExtractionModel:
    """Fit the CRF by maximising the conditional likelihood with L2 regularisation."""
    block_features, same_container, labels = (
        [value for chain in column for value in chain] for column in zip(*examples)
    )
    same_container, labels = np.array(same_container, dtype=int), np.array(
        labels, dtype=int
    )
    # Deduplicate feature sets so that blocks with identical features are scored once.
    feature_sets, feature_set_ids = np.unique(
        np.array(block_features, dtype=object), return_inverse=True
    )
    names_per_set = [feature_set.split() for feature_set in feature_sets]
    vocabulary: dict[str, int] = {}
    feature_ids = np.array(
        [
            vocabulary.setdefault(name, len(vocabulary))
            for names in names_per_set
            for name in names
        ]
    )
    row_indices = np.repeat(
        np.arange(len(names_per_set)), list(map(len, names_per_set))
    )
    chains = ChainBatch([len(example[0]) for example in examples])
    to_indices = np.setdiff1d(np.arange(len(labels)), chains.firsts)
    observed_transitions = np.zeros((2, _NUM_LABELS, _NUM_LABELS))
    np.add.at(
        observed_transitions,
        (same_container[to_indices], labels[to_indices - 1], labels[to_indices]),
        1,
    )

    def count_features(
        main_probs: np.ndarray, transition_counts: Sequence[np.ndarray]
    ) -> np.ndarray:
        return np.append(
            np.bincount(
                feature_ids, np.bincount(feature_set_ids, main_probs)[row_indices]
            ),
            transition_counts,
        )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[: len(vocabulary)], params[len(vocabulary) :].reshape(
            observed_transitions.shape
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(params)
        marginals = chains.marginals(
            _build_emissions(
                np.bincount(row_indices, weights[feature_ids])[feature_set_ids]
            ),
            transitions[same_container],
        )
        expected = count_features(
            marginals.states[:, 1],
            [marginals.steps[same_container == flag].sum(axis=0) for flag in (0, 1)],
        )
        return (
            marginals.log_partition - params @ (observed - _L2_PENALTY / 2 * params),
            expected - observed + _L2_PENALTY * params,
        )

    observed = count_features(labels, observed_transitions)
    weights, transitions = unpack(minimize(objective, len(observed)))
    return ExtractionModel(dict(zip(vocabulary, weights.tolist())), transitions)


def _build_emissions(main_scores: Sequence[float]) -> np.ndarray:
    return np.column_stack([np.zeros(len(main_scores)), main_scores])


def train_extractor(
    labelled_pages: DataFrame, max_training_pages: int = 300
) -> ExtractionModel:
    """Train the CRF on up to ``max_training_pages`` rows of ``html`` and ``main_blocks``, plus the starter pages.

    ``main_blocks`` holds block indices as returned by ``extract_page_blocks``. Rows where it is null are skipped
    and do not count towards the limit.
    """

    def featurize(sampled_pages: DataFrame) -> DataFrame:
        build_examples = per_row(
            lambda *page: (
                [(chains,)] if (chains := list(_generate_examples(*page))) else []
            )
        )
        return flat_map(
            sampled_pages,
            ["html", "main_blocks"],
            build_examples,
            f"chains array<struct<{_EXAMPLE_SCHEMA}>>",
            ["draw"],
        )

    sample = collect_sample(
        labelled_pages.select("html", "main_blocks"),
        "html",
        max_training_pages,
        featurize,
    )
    examples = [
        tuple(chain.values()) for page in sample["chains"].to_pylist() for chain in page
    ]
    return _fit_crf(
        [
            *examples,
            *(
                chain
                for html in generate_starter_pages()
                for chain in _generate_examples(html, _find_marked_blocks(html))
            ),
        ]
    )


def decode_main_texts(
    htmls: Sequence[str | None], model: ExtractionModel, separator: str = " "
) -> list[str]:
    """Return each page's main text: the blocks that Viterbi decoding labels as main, concatenated in page order."""
    pages = [parse_text_blocks(html) for html in htmls]
    block_features = [
        feature_set
        for blocks in pages
        for feature_set in extract_block_features(blocks)
    ]
    scores = {
        names: sum(model.weights.get(name, 0.0) for name in names.split())
        for names in set(block_features)
    }
    same_container = np.array(
        [flag for blocks in pages for flag in _same_container_flags(blocks)], dtype=int
    )
    emissions = _build_emissions([scores[names] for names in block_features])
    labels = iter(
        ChainBatch(list(map(len, pages)))
        .viterbi(emissions, model.transitions[same_container])
        .tolist()
    )
    return [
        separator.join(
            block.text for block in compress(blocks, islice(labels, len(blocks)))
        )
        for blocks in pages
    ]


def extract_main_text(
    pages: DataFrame,
    model: ExtractionModel,
    separator: str = " ",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each row's ``keep`` columns and the main ``text`` extracted from its full ``html``.

    The extracted text replaces any ``text`` column in ``keep``, and is empty for null pages and pages without
    main blocks. Null IDs and duplicate rows are preserved, and empty input produces no rows.
    """

    def extract(htmls: pa.Array) -> list[list[tuple[str]]]:
        return [
            [(text,)]
            for text in decode_main_texts(python_values(htmls), model, separator)
        ]

    return flat_map(pages, ["html"], extract, "text string", keep)
