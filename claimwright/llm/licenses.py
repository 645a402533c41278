"""License notice detection using only built-in DataFrame functions.

Each text is split into overlapping windows of word shingles. A template becomes a candidate when it shares a
MinHash band with a window, and is then verified by its exact shingle containment within one span of the text.
The number of bands is computed from a lower bound on the collision probability of a true match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.columns import literal_rows, text_key
from claimwright.llm.findings import join_with_bloom_filter
from claimwright.llm.license_templates import LICENSE_TEMPLATES
from claimwright.operators.lookup import join_lookup
from claimwright.storage.scratch import checkpoint_with_metrics

# A match may span up to this multiple of its template's length, to allow for inserted names and dates.
SPAN_LENGTH_FACTOR = 2

_WORDS_SQL = r"regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0) AS words"


@dataclass(frozen=True)
class ScanSettings:
    """Shingling, MinHash and match threshold settings for a license scan.

    A text matches if one span contains at least ``min_containment`` of a template's distinct shingles. Such a
    match is retrieved with probability at least ``1 - max_miss_probability``. Short notices have low similarity
    to any window, so more than one hash per band only helps if all templates are long.
    """

    shingle_words: int = 3
    window_shingles: int = 8
    window_stride: int = 6
    hashes_per_band: int = 1
    min_containment: float = 0.8
    max_miss_probability: float = 0.001

    def __post_init__(self) -> None:
        if not 0 < self.window_stride < self.window_shingles:
            raise ValueError("windows must overlap")

    def bands_needed(self, num_distinct: Column, num_shingles: Column) -> Column:
        """Return the number of bands a template needs, given its distinct and total shingle counts.

        Assign each shared shingle to one window. A window with ``s`` of them collides with the template in a
        band with probability at least ``(s / union) ** hashes``, and no two windows can collide through different
        shingles. The sum over windows is minimised when the shared shingles are spread evenly across the span.
        """
        min_shared = F.ceil(num_distinct * self.min_containment - 1e-9)
        num_windows = F.least(
            min_shared,
            F.ceil(SPAN_LENGTH_FACTOR * num_shingles / self.window_stride) + 1,
        )
        collision_prob = num_windows * F.pow(
            min_shared / num_windows / (num_distinct + self.window_shingles - 1),
            self.hashes_per_band,
        )
        return F.ceil(
            F.log(F.lit(self.max_miss_probability)) / F.log1p(-collision_prob)
        ).cast("int")


def _shingles_sql(call_format: str, shingle_words: int) -> str:
    """Build SQL for an array of shingles, substituting each shingle's words as the arguments of ``call_format``."""
    shingle_sql = call_format.format(
        ", ".join(f"words[i + {offset}]" for offset in range(shingle_words))
    )
    return f"transform(if(size(words) >= {shingle_words}, sequence(0, size(words) - {shingle_words}), array()), i -> {shingle_sql})"


def _band_key_sql(minhash_sql: str, settings: ScanSettings) -> str:
    """Build SQL for a band key. ``minhash_sql`` computes the minimum shingle hash for a ``{seed}`` placeholder."""
    seeds = [
        f"band * {settings.hashes_per_band} + {row}"
        for row in range(settings.hashes_per_band)
    ]
    return f"xxhash64({', '.join(minhash_sql.format(seed=seed) for seed in seeds)}) AS band_key"


def _prepare_templates(templates: DataFrame, settings: ScanSettings) -> DataFrame:
    shingled = (
        templates.selectExpr("license", _WORDS_SQL)
        .where(F.size("words") >= settings.shingle_words)
        .distinct()
        .selectExpr(
            "xxhash64(license, words) AS template_id",
            "license",
            _shingles_sql("concat_ws(' ', {})", settings.shingle_words)
            + " AS shingles",
            _shingles_sql("xxhash64({})", settings.shingle_words) + " AS hashes",
        )
        .withColumn("shingles", F.array_distinct("shingles"))
    )
    num_bands = settings.bands_needed(F.size("shingles"), F.size("hashes"))
    template = F.struct(
        "license", "shingles", (SPAN_LENGTH_FACTOR * F.size("hashes")).alias("reach")
    )
    return shingled.select(
        "template_id", template.alias("template"), "hashes", num_bands.alias("bands")
    )


def _compute_template_bands(
    prepared_templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    banded = prepared_templates.selectExpr(
        "template_id", "hashes", "explode(sequence(0, bands - 1)) AS band"
    )
    minhash_sql = "array_min(transform(hashes, h -> xxhash64({seed}, h)))"
    return banded.selectExpr(_band_key_sql(minhash_sql, settings), "template_id")


def _compute_window_bands(
    texts: DataFrame, num_bands: int, settings: ScanSettings
) -> DataFrame:
    window_size = settings.window_shingles
    stride = settings.window_stride
    windows_sql = f"transform(sequence(1, size(hashes), {stride}), start -> slice(hashes, start, {window_size}))"
    windows = (
        texts.selectExpr("document", _WORDS_SQL)
        .selectExpr(
            "document",
            _shingles_sql("xxhash64({})", settings.shingle_words) + " AS hashes",
        )
        .selectExpr(
            "document", f"explode(if(size(hashes) > 0, {windows_sql}, NULL)) AS window"
        )
    )
    # One column per shingle keeps the innermost loop in codegen. A short final window is padded with its first hash.
    hash_columns = [
        f"coalesce(get(window, {i}), window[0]) AS h{i}" for i in range(window_size)
    ]
    minhash_sql = (
        "least("
        + ", ".join(f"xxhash64({{seed}}, h{i})" for i in range(window_size))
        + ")"
    )
    banded = windows.selectExpr("document", *hash_columns).selectExpr(
        "*", f"explode(sequence(0, {num_bands - 1})) AS band"
    )
    return banded.selectExpr(_band_key_sql(minhash_sql, settings), "document")


def _verify_candidates(candidates: DataFrame, settings: ScanSettings) -> DataFrame:
    """Score each candidate template's best span, and keep the matches that do not overlap a better match."""
    shingles_sql = _shingles_sql("concat_ws(' ', {})", settings.shingle_words)
    # For each template, start a span at every matching shingle and pick the span with the most shared shingles.
    best_spans_sql = """
        transform(templates, t -> named_struct('template', t, 'best', array_max(transform(
            filter(sequence(0, size(shingles) - 1), i -> array_contains(t.shingles, shingles[i])),
            i -> named_struct(
                'shared', size(array_intersect(t.shingles, slice(shingles, i + 1, t.reach))), 'earliness', -i)))))
    """
    matches_sql = f"""
        transform(
            filter(fullest, f -> f.best.shared / size(f.template.shingles) >= {settings.min_containment}D),
            f -> named_struct(
                'license', f.template.license,
                'merit', named_struct(
                    'containment', f.best.shared / size(f.template.shingles), 'shared', f.best.shared),
                'start', -f.best.earliness,
                'end', -f.best.earliness + {settings.shingle_words - 1} + int(array_max(transform(
                    f.template.shingles,
                    s -> array_position(slice(shingles, 1 - f.best.earliness, f.template.reach), s))))))
    """
    best_matches_sql = """
        inline(transform(
            filter(matches, m -> NOT exists(matches, o -> o.merit > m.merit AND o.start < m.end AND m.start < o.end)),
            m -> named_struct(
                'license', m.license, 'containment', m.merit.containment, 'start_word', m.start, 'end_word', m.end,
                'notice', array_join(slice(words, m.start + 1, m.end - m.start), ' '))))
    """
    return (
        candidates.selectExpr("document.doc_id", "templates", _WORDS_SQL)
        .selectExpr("*", f"{shingles_sql} AS shingles")
        .selectExpr("*", f"{best_spans_sql} AS fullest")
        .selectExpr("doc_id", "words", f"{matches_sql} AS matches")
        .selectExpr("doc_id", best_matches_sql)
    )


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Find license notices, returning one row per document row and matching template.

    ``templates`` has ``license`` and ``text`` columns and defaults to common notices. The output has ``doc_id``,
    ``license``, ``containment`` and ``notice``, which holds the words from ``start_word`` to ``end_word``
    (exclusive) of the earliest best span. Among overlapping matches only the best are kept, ranked by
    containment and then by length, so a notice is not also reported as a similar license.

    Words are lowercased runs of letters and digits. Null texts, texts shorter than a shingle and empty tables
    produce no matches. Null ids are reported as null, templates are deduplicated, and other columns are ignored.
    """
    if templates is None:
        templates = literal_rows(
            documents.sparkSession, LICENSE_TEMPLATES, ["license", "text"]
        )
    prepared_templates, metrics = checkpoint_with_metrics(
        _prepare_templates(templates, settings), bands=F.max("bands")
    )
    texts = documents.select(text_key().alias("document"), "text")
    window_bands = _compute_window_bands(texts, metrics["bands"] or 1, settings)
    pairs = (
        join_lookup(
            window_bands,
            _compute_template_bands(prepared_templates, settings),
            ["band_key"],
        )
        .drop("band_key")
        .distinct()
    )
    candidates = join_lookup(
        pairs, prepared_templates.select("template_id", "template"), ["template_id"]
    )
    templates_by_document = candidates.groupBy("document").agg(
        F.collect_list("template").alias("templates")
    )
    return _verify_candidates(
        join_with_bloom_filter(texts, F.col("document"), templates_by_document),
        settings,
    )
