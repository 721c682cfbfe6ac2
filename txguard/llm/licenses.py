"""Paragraph-level license classifier. The scan uses only built-in DataFrame functions.

Logistic regressions over sparse word n-grams predict whether a paragraph grants a license and
which license families it refers to, including ``unknown``. They are trained on a fixed number of
synthetic paragraphs and calibrated on fully held-out templates. A predicted family is accepted
only if the paragraph also contains one of its names or most of one of its notice templates.
"""

import json
import random
import re
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from txguard.llm import license_notices as known
from txguard.llm.corpus import whole_text
from txguard.llm.learning import Adam, sigmoid

UNKNOWN = "unknown"
CLASSES = (*known.NOTICES, UNKNOWN)

# A paragraph ends at a blank line, or at a line that ends a sentence; wrapped lines stay joined.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"
_TITLE_VERSION_PATTERN = r"Version\s+\d"
_PARAGRAPH_KEY = ["doc_id", "text_hash", "paragraph"]
_INTERCEPT = ""
_MIN_NGRAM_COUNT = 10
_HOLDOUT_INTERVAL = 4
_STEPS, _PENALTY = 300, 3e-4


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated coefficients with one row per n-gram and one column per class.

    An extra, final column predicts whether a license is granted. ``held_out_accuracy`` is measured
    on new paragraphs from training templates, ``unseen_wording_accuracy`` on held-out templates.
    """

    grams: tuple[str, ...]
    coefficients: np.ndarray
    temperature: float
    held_out_accuracy: float
    unseen_wording_accuracy: float


def fit_license_model(
    spark: SparkSession, num_examples: int = 6000, seed: int = 0
) -> LicenseModel:
    """Train with a quarter of the templates held out for calibration, then refit on all data."""
    rng = random.Random(seed)
    templates, texts, labels = zip(
        *(_generate_training_example(rng) for _ in range(num_examples))
    )
    texts_df = _create_literal_df(
        spark, [{"text": text} for text in texts], "text string"
    )
    ngram_rows = (
        texts_df.select(_words("text").alias("words"))
        .select(_extract_ngrams(F.col("words")))
        .collect()
    )
    ngram_counts = Counter(ngram for (ngrams,) in ngram_rows for ngram in ngrams)
    vocabulary = sorted(
        ngram for ngram, count in ngram_counts.items() if count >= _MIN_NGRAM_COUNT
    )
    ngram_index = {ngram: i for i, ngram in enumerate(vocabulary)}
    features = np.zeros((len(ngram_rows), len(vocabulary)), np.float32)
    for row, (ngrams,) in zip(features, ngram_rows):
        row[[ngram_index[ngram] for ngram in ngrams if ngram in ngram_index]] = 1
    targets = np.array(labels, np.float32)

    pools = known.GRANT_TEMPLATES, known.DENIAL_TEMPLATES, known.MENTION_TEMPLATES
    unseen_mask = np.isin(
        templates, [t for pool in pools for t in pool[1::_HOLDOUT_INTERVAL]]
    )
    holdout_mask = ~unseen_mask & (np.arange(num_examples) % _HOLDOUT_INTERVAL == 0)
    train_mask = ~unseen_mask & ~holdout_mask
    logits = (
        features @ _fit_l1_logistic(features[train_mask], targets[train_mask])
    ).astype(float)
    temperature = _fit_temperature(logits[unseen_mask], targets[unseen_mask])
    probs = sigmoid(logits / temperature)
    is_correct = ((probs * probs[:, -1:] > 0.5) == targets * targets[:, -1:])[
        :, :-1
    ].all(axis=1)
    accuracies = float(is_correct[holdout_mask].mean()), float(
        is_correct[unseen_mask].mean()
    )
    coefficients = _fit_l1_logistic(features, targets) / temperature
    return LicenseModel(tuple(vocabulary), coefficients, temperature, *accuracies)


def _fit_l1_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L1-regularized binary logistic regression for each column of ``targets``.

    The first feature is the intercept, which is not penalized.
    """
    coefficients = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    optimizer = Adam(coefficients, rate=0.2)
    for _ in range(_STEPS):
        errors = (sigmoid(features @ coefficients) - targets) / len(targets)
        l1_gradient = _PENALTY * np.sign(coefficients)
        l1_gradient[0] = 0
        optimizer.step(features.T @ errors + l1_gradient)
    return coefficients


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss.

    Labels are smoothed as in Platt scaling to avoid overconfidence on small samples.
    """
    positives = targets.sum(axis=0)
    negatives = (1 - targets).sum(axis=0)
    smoothed = np.where(targets, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - smoothed * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.25, 4, 33), key=log_loss))


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.6,
    min_match: float = 0.7,
) -> DataFrame:
    """Return one row per paragraph and granted license family, deduplicating repeated documents.

    Columns: ``doc_id``, ``text_hash``, ``paragraph`` (zero-based), ``family``, ``probability`` and
    ``template_match``. The match score is 1 if the paragraph names the family, and otherwise the
    largest fraction of any template's bigrams found in the paragraph. It is 0 if the paragraph has
    a qualifier, such as "noncommercial", that does not apply to the family. If no predicted family
    reaches ``min_match``, the paragraph gets a single row with family ``unknown``.
    """
    words = F.col("words")
    bigrams = _to_bigrams(words)
    overlaps = F.transform(
        "templates", lambda t: F.size(F.array_intersect(t, bigrams)) / F.size(t)
    )
    match_score = (
        F.when(F.arrays_overlap(_mask_license_names(words), "qualifiers"), 0)
        .when(F.arrays_overlap(_names_in(words), "names"), 1)
        .otherwise(F.coalesce(F.array_max(overlaps), F.lit(0.0)))
    )
    finding = F.struct("probability", match_score.alias("template_match"), "family")
    confirmed = F.filter("findings", lambda x: x["template_match"] >= min_match)
    unknown = F.array(F.array_max("findings").withField("family", F.lit(UNKNOWN)))
    # The weights and families tables are safe to broadcast: they do not grow with the corpus.
    return (
        _predict(
            _extract_candidate_paragraphs(docs),
            F.broadcast(_build_weights_df(docs.sparkSession, model)),
        )
        .filter(F.col("probability") >= min_probability)
        .join(F.broadcast(_build_families_df(docs.sparkSession)), "family", "left")
        .groupBy(*_PARAGRAPH_KEY)
        .agg(F.collect_list(finding).alias("findings"))
        .withColumn(
            "findings", F.when(F.size(confirmed) > 0, confirmed).otherwise(unknown)
        )
        .select(*_PARAGRAPH_KEY, F.inline("findings"))
        .select(*_PARAGRAPH_KEY, "family", "probability", "template_match")
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each row's ``doc_id``, sorted distinct ``licenses`` and supporting ``findings``.

    Both arrays are empty if the text is null, empty or has no license notice. A finding between
    the title and closing phrase of a full license text is attributed to that license, which is
    recorded in ``in_terms_of``. For example, the GPL mentions the AGPL without granting it. If the
    license text is truncated, each finding is attributed to its own family.
    """
    finding = F.struct("paragraph", "family", "probability", "template_match")
    findings_df = (
        classify_paragraphs(docs, model)
        .groupBy(
            F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")
        )
        .agg(F.array_sort(F.collect_list(finding)).alias("findings"))
    )
    texts_df = docs.select("doc_id", whole_text().alias("text"))
    boundaries_df = texts_df.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _find_license_boundaries().alias("edges"),
    )
    join_cond = F.equal_null("doc_id", "found_id") & (
        F.col("text_hash") == F.col("found_hash")
    )
    findings = F.transform(
        F.coalesce("findings", F.array()),
        lambda x: x.withField("in_terms_of", _get_enclosing_family(x["paragraph"])),
    )
    families = F.transform(
        "findings", lambda x: F.coalesce(x["in_terms_of"], x["family"])
    )
    return (
        boundaries_df.join(findings_df, join_cond, "left")
        .select(
            "doc_id",
            "findings",
            F.explode(F.array(_find_full_text_spans())).alias("full_texts"),
        )
        .withColumn("findings", findings)
        .select(
            "doc_id",
            F.array_sort(F.array_distinct(families)).alias("licenses"),
            "findings",
        )
    )


def _find_license_boundaries() -> Column:
    """Return each ``paragraph`` that ``opens`` or ``closes`` a full license text."""

    def to_boundary(body: Column, index: Column) -> Column:
        def matches(pattern: str) -> Column:
            return body.rlike(pattern.replace(" ", r"\s+"))

        opens, closes = [], []
        for family, (name, closing_phrase) in known.FULL_TEXT_MARKERS.items():
            opens.append(
                F.when(matches(rf"\A\W*(?:{name}) {_TITLE_VERSION_PATTERN}"), family)
            )
            closes.append(F.when(matches(closing_phrase), family))
        return F.struct(
            index.alias("paragraph"),
            F.coalesce(*opens).alias("opens"),
            F.array_compact(F.array(*closes)).alias("closes"),
        )

    candidates = F.transform(F.split("text", _PARAGRAPH_BREAK_PATTERN), to_boundary)
    boundaries = F.filter(
        candidates, lambda x: x["opens"].isNotNull() | (F.size(x["closes"]) > 0)
    )
    return F.when(F.col("text").rlike(_TITLE_VERSION_PATTERN), boundaries)


def _find_full_text_spans() -> Column:
    """Return the ``family``, ``start`` and ``stop`` of each license title in ``edges``.

    ``stop`` is null if the license text is incomplete.
    """

    def to_span(title: Column) -> Column:
        def is_span_end(boundary: Column) -> Column:
            is_end = boundary["opens"].isNotNull() | F.array_contains(
                boundary["closes"], title["opens"]
            )
            return (boundary["paragraph"] > title["paragraph"]) & is_end

        end = F.get(F.filter("edges", is_span_end), 0)
        stop = F.when(end["opens"].isNull(), end["paragraph"]).alias("stop")
        return F.struct(
            title["opens"].alias("family"), title["paragraph"].alias("start"), stop
        )

    return F.transform(
        F.filter("edges", lambda boundary: boundary["opens"].isNotNull()), to_span
    )


def _get_enclosing_family(paragraph: Column) -> Column:
    enclosing = F.filter(
        "full_texts", lambda span: paragraph.between(span["start"], span["stop"])
    )
    return F.get(enclosing, 0)["family"]


def _extract_candidate_paragraphs(docs: DataFrame) -> DataFrame:
    """Return the tokenized ``words`` of each paragraph that contains a license keyword."""
    return (
        docs.select("doc_id", whole_text().alias("text"))
        .filter(_has_license_keyword("text"))
        .withColumns(
            {
                "text_hash": F.xxhash64("text"),
                "parts": F.split("text", _PARAGRAPH_BREAK_PATTERN),
            }
        )
        .select("doc_id", "text_hash", F.posexplode("parts").alias("paragraph", "body"))
        .filter(_has_license_keyword("body"))
        .dropDuplicates(_PARAGRAPH_KEY)
        .select(*_PARAGRAPH_KEY, _words("body").alias("words"))
    )


def _predict(paragraphs_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return each paragraph's ``words`` with the ``probability`` that it grants each ``family``."""
    logits = (F.sum(F.col("weights")[i]) for i in range(len(CLASSES) + 1))
    *family_probs, grant_prob = (1 / (1 + F.exp(-logit)) for logit in logits)
    findings = (
        F.struct(
            F.lit(family).alias("family"),
            (grant_prob * family_prob).alias("probability"),
        )
        for family, family_prob in zip(CLASSES, family_probs)
    )
    words = F.when(F.col("gram") == _INTERCEPT, F.col("words")).alias("words")
    return (
        paragraphs_df.withColumn("gram", F.explode(_extract_ngrams(F.col("words"))))
        .select(*_PARAGRAPH_KEY, "gram", words)
        .join(weights_df, "gram")
        .groupBy(*_PARAGRAPH_KEY)
        .agg(F.max("words").alias("words"), F.array(*findings).alias("findings"))
        .select(*_PARAGRAPH_KEY, "words", F.inline("findings"))
    )


def _has_license_keyword(text: str) -> Column:
    return F.regexp_like(text, F.lit("(?i)" + "|".join(known.KEYWORD_PATTERNS)))


def _words(text: Column | str) -> Column:
    text = F.lower(text)
    for pattern, replacement in known.SPELLING_NORMALIZATIONS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def _to_bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    left_words = F.slice(words, 1, count)
    right_words = F.slice(words, 2, count)
    return F.zip_with(
        left_words, right_words, lambda left, right: F.concat_ws(" ", left, right)
    )


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct features: intercept, unigrams, bigrams and bracketed license names.

    Names are masked as ``_`` in unigrams and bigrams so that these generalize across families.
    """
    names = F.transform(
        _names_in(words), lambda name: F.concat(F.lit("["), name, F.lit("]"))
    )
    masked = _mask_license_names(words)
    return F.array_distinct(
        F.concat(F.array(F.lit(_INTERCEPT)), masked, _to_bigrams(masked), names)
    )


def _build_weights_df(spark: SparkSession, model: LicenseModel) -> DataFrame:
    ngram_weights = zip(model.grams, model.coefficients.tolist())
    rows = [{"gram": ngram, "weights": weights} for ngram, weights in ngram_weights]
    return _create_literal_df(spark, rows, "gram string, weights array<double>")


def _normalize_name(name: str) -> str:
    """Normalize a license name to match the tokenization in ``_words``."""
    name = name.lower()
    for pattern, replacement in known.SPELLING_NORMALIZATIONS.items():
        name = re.sub(pattern, replacement, name)
    return " ".join(re.findall("[a-z]+", name))


def _license_name_pattern() -> Column:
    names = sorted(
        {
            _normalize_name(name)
            for aliases in known.LICENSE_NAMES.values()
            for name in aliases
        },
        reverse=True,
    )
    return F.lit(rf"\b(?:{'|'.join(names)})\b")


def _names_in(words: Column) -> Column:
    """Extract license names from ``words``. A longer name takes precedence over any it contains."""
    return F.regexp_extract_all(F.array_join(words, " "), _license_name_pattern(), 0)


def _mask_license_names(words: Column) -> Column:
    return F.split(
        F.regexp_replace(F.array_join(words, " "), _license_name_pattern(), "_"), " "
    )


def _build_families_df(spark: SparkSession) -> DataFrame:
    """Build a lookup table of each family's ``names``, ``qualifiers`` and bigram ``templates``."""
    names = {
        family: list(map(_normalize_name, aliases))
        for family, aliases in known.LICENSE_NAMES.items()
    }
    lookups = {"names": names, "qualifiers": known.QUALIFIERS, "notices": known.NOTICES}
    rows = [
        {"family": family}
        | {name: lookup.get(family, ()) for name, lookup in lookups.items()}
        for family in known.NOTICES
    ]
    schema = ", ".join(
        ["family string", *(f"{name} array<string>" for name in lookups)]
    )
    unnamed_notices = F.filter(
        F.transform("notices", _words), lambda words: F.size(_names_in(words)) == 0
    )
    templates = F.transform(
        unnamed_notices, lambda words: F.array_distinct(_to_bigrams(words))
    )
    return (
        _create_literal_df(spark, rows, schema)
        .withColumn("templates", templates)
        .drop("notices")
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame by embedding ``rows`` as a literal in the query plan.

    This avoids ``createDataFrame``, which would start Python workers on the executors.
    """
    parsed = F.from_json(F.lit(json.dumps(rows)), ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _generate_training_example(rng: random.Random) -> tuple[str, str, list[bool]]:
    """Return a template, a paragraph rendered from it and padded with filler, and its labels."""
    families = rng.sample(list(known.LICENSE_NAMES), rng.choice((1, 1, 1, 2)))
    names = [rng.choice(known.LICENSE_NAMES[family]) for family in families]
    kind_weights = {
        "grant": 7,
        "notice": 4,
        "unknown": 2,
        "denial": 3,
        "mention": 2,
        "other": 3,
    }
    (kind,) = rng.choices(list(kind_weights), list(kind_weights.values()))
    templates, is_grant = known.GRANT_TEMPLATES, True
    if kind == "notice":
        families = [rng.choice(list(known.NOTICES))]
        templates = known.NOTICES[families[0]]
    elif kind == "unknown":
        random_name = "".join(rng.choices(string.ascii_lowercase, k=7))
        families, names = [UNKNOWN], [
            random_name + rng.choice(("", "", " Public", " Software"))
        ]
    elif kind == "denial":
        templates = known.DENIAL_TEMPLATES
        is_grant = False
    elif kind == "mention":
        families, names, is_grant = (
            families[:1],
            names[:1],
            names[0] not in known.AMBIGUOUS_NAMES,
        )
        templates = ("{}",) if is_grant else known.MENTION_TEMPLATES
    elif kind == "other":
        templates, families, is_grant = known.NON_NOTICES, [], False

    def sample_filler() -> list[str]:
        """Sample unrelated words or sentences, which do not affect the labels."""
        pool, max_count = rng.choice([(known.FILLER_WORDS, 10), (known.NON_NOTICES, 2)])
        return rng.choices(pool, k=rng.choice((0, 0, 1, max_count)))

    template = rng.choice(templates)
    if kind in ("grant", "denial") and rng.random() < 1 / 3:
        parts = (
            known.SUBJECTS,
            ("",) if is_grant else known.NEGATIONS,
            known.VERBS,
            known.TERMS_TEMPLATES,
        )
        template = " ".join(map(rng.choice, parts))
    text = template.format(
        rng.choice((" or ", " or the ", " and ", " and the ")).join(names)
    )
    labels = [*(name in families for name in CLASSES), is_grant]
    return template, " ".join([*sample_filler(), text, *sample_filler()]), labels
