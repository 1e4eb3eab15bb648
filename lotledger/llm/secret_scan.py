"""Detect credentials with high-recall regex patterns, then filter out false positives with a random forest.

Candidate matching, feature extraction, scoring and redaction are all row-level Spark SQL expressions.
The forest is trained with Spark ML and compiled to nested IF expressions, so a scan needs no shuffle
and no Python UDFs, and the model is a plain string that can be stored anywhere.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    left,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lotledger.llm import secret_terms as terms
from lotledger.llm.frames import (
    expand_struct,
    named,
    materialize,
    get_unused_column_name,
)

REDACTION = "[SECRET]"
MAX_TRAINING_FINDINGS = 50_000
# Characters of context on each side of a candidate, limited to the same line.
CONTEXT_CHARS = 48


def _alternation_pattern(words: list[str]) -> str:
    return f"(?:{'|'.join(sorted(map(re.escape, words), key=len, reverse=True))})"


def _whole_word_pattern(words: list[str]) -> str:
    return f"(?<![a-z]){_alternation_pattern(words)}s?(?![a-z])"


_TOKEN_CHAR = r"[\w+/~-]"
_PRIVATE_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY[A-Z ]{0,8}-----"
    r"(?:[\w+/=\s\\:,-]{0,16384}?-----END [A-Z ]{1,48}-----|[\w+/=\r\n\\]*+)"
)
# A long run of token characters with up to three more dot-separated segments, excluding plain words.
_LONG_TOKEN = (
    rf"(?={_TOKEN_CHAR}{{16}})(?![A-Z]?[a-z]*+(?!{_TOKEN_CHAR})|[A-Z]++(?!{_TOKEN_CHAR}))"
    rf"{_TOKEN_CHAR}++(?:\.{_TOKEN_CHAR}{{16,}}+){{0,3}}(?:==?+(?![\w\"']))?"
)
# Prefixes that introduce a value: an assignment to a name such as `db_password`, or the username in a URL.
_SECRET_NAME = rf"(?i:{_TOKEN_CHAR}{{0,64}}?{_alternation_pattern(terms.SECRET_WORDS)}[\w-]{{0,24}}+)"
_ASSIGNMENT = rf"{_SECRET_NAME}[\"']?[ \t]{{0,8}}(?::=|=>|[:=])[ \t]{{0,8}}"
_VALUE_PREFIX = rf"(?={_TOKEN_CHAR}++[\"']?[ \t]{{0,8}}+[:=])(?://[\w.~%-]{{0,64}}+:(?=[^\s/@]{{1,128}}+@)|{_ASSIGNMENT}[\"']?)"
# A value ends at its closing quote, the `@` before a URL host, a call's closing parenthesis, or else a separator.
_VALUE = (
    r"(?:(?<=\")[^\"\n]{4,256}+(?=\")|(?<=')[^'\n]{4,256}+(?=')|(?<=:)[^\s/@]{1,128}+(?=@)"
    r"|[^\s\"'`,;()]{4,}+(?=\)++(?![^\s,;:.]))|[^\s\"'`,;]{4,}+)"
)
_AUTH_SCHEME = r"(?i:(?:bearer|basic|token) )?+"
_URL_PARAMETER = rf"(?<=[?&]){_SECRET_NAME}=[^\s\"'`&#<>()]++"
_XML_ELEMENT = rf"(?<=<){_SECRET_NAME}>[^\s<]{{4,}}+(?=</)"
_CLI_OPTION = rf"(?=--\w){_SECRET_NAME} (?!-)[\"']?{_VALUE}"
# In prose, require a digit to distinguish a password from an ordinary word.
_PASSWORD_SENTENCE = (
    r"(?i:pass(?:word|phrase) is )(?=[^\s\d]*+\d)[^\s\"'`,;]{3,}[^\s\"'`,;.)]"
)
_CANDIDATE_ALTERNATIVES = (
    _PRIVATE_KEY_BLOCK,
    _URL_PARAMETER,
    f"{_VALUE_PREFIX}{_AUTH_SCHEME}(?!-----BEGIN){_VALUE}",
    _XML_ELEMENT,
    _CLI_OPTION,
    _PASSWORD_SENTENCE,
    _LONG_TOKEN,
)
CANDIDATE_PATTERN = f"(?<!{_TOKEN_CHAR})(?:{'|'.join(_CANDIDATE_ALTERNATIVES)})"
# The part of a candidate that comes before its value.
_CANDIDATE_PREFIX = rf"^(?://[\w.~%-]*+:|(?:{_ASSIGNMENT}|{_SECRET_NAME}(?i:>| is | ))[\"']?){_AUTH_SCHEME}(?=.)"


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL: the fraction of trees that classify the feature struct `f` as a secret."""

    vote: str


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` references it repeatedly or inside a loop."""
    return transform(array(value), body)[0]


def build_candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the feature struct from a value, its surrounding text and its file path. All inputs must be non-null."""
    length = greatest(F.length(value), lit(1))
    before = lower(substring_index(right(before, lit(CONTEXT_CHARS)), "\n", -1))
    context = concat_ws(
        " ", before, lower(substring_index(left(after, lit(CONTEXT_CHARS)), "\n", 1))
    )

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    features = {
        "length": length,
        "transitions": (
            regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) - 1
        )
        / length,
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio(r"[-_./:\s]"),
        "dictionary": match_ratio(f"(?i){_alternation_pattern(terms.DICTIONARY)}"),
        "known_prefix": value.rlike(f"^{_alternation_pattern(terms.KEY_PREFIXES)}"),
        "is_reference": value.rlike(
            r"^(?:\$[{(]|\$[A-Z_]+$|[<\[%{].*[>\]%}]$|\{\{|[\w.]+[(\[]\)?$)"
        ),
        "sample_path": lower(path).rlike(_whole_word_pattern(terms.SAMPLE_PATH_WORDS)),
        "settings_path": lower(path).rlike(
            _whole_word_pattern(terms.CONFIG_PATH_WORDS)
        ),
        "is_assigned": before.rlike(r"[:=>][ \t]*[\"']?$"),
        "named_secret": before.rlike(
            rf"(?:{_alternation_pattern(terms.SECRET_WORDS)}(?: is)?\W*|//[^/\s]*:)$"
        ),
        "named_public": before.rlike(
            rf"{_whole_word_pattern(terms.PUBLIC_WORDS)}\d*(?: is)?\W*$"
        ),
        "secret_nearby": context.rlike(_alternation_pattern(terms.SECRET_WORDS)),
        "public_nearby": context.rlike(_whole_word_pattern(terms.PUBLIC_WORDS)),
        "sample_nearby": context.rlike(_whole_word_pattern(terms.SAMPLE_WORDS)),
    }
    return struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


def _tree_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Compile a Spark ML tree's debug string to SQL. Each node is a `Predict` leaf or `If`, subtree, `Else`, subtree."""
    line = next(lines)
    if not (split := re.search(r"feature (\d+) <= (\S+)\)", line)):
        return str(round(float(line.split()[-1])))
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"IF(f.{feature_names[int(split[1])]} <= {split[2]}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"


def train_forest(
    findings: DataFrame,
    *,
    num_trees: int = 25,
    max_depth: int = 8,
    max_findings: int = MAX_TRAINING_FINDINGS,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on labelled findings with columns `value`, `before`, `after`, `path` and `is_secret`.

    At most `max_findings` rows are used, sampled by hash. Rows with a null value or label are dropped, and other
    nulls are treated as empty strings. With no training data, the model classifies every candidate as a secret.
    """
    text_columns = [
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    ]
    labelled = findings.dropna(subset=["value", "is_secret"]).orderBy(
        xxhash64(*text_columns), "is_secret"
    )
    features = build_candidate_features(*text_columns).alias("f")
    examples = materialize(
        labelled.limit(max_findings).select(
            features, col("is_secret").cast("double").alias("label")
        )
    )
    if examples.isEmpty():
        return SecretForest("1D")
    feature_names = examples.schema["f"].dataType.names
    assembled = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(examples.select("f.*", "label"))
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.4",
        minInstancesPerNode=2,
        seed=seed,
    )
    tree_dumps = (
        iter(tree.toDebugString.splitlines()[1:])
        for tree in classifier.fit(assembled.coalesce(1)).trees
    )
    return SecretForest(
        f"({' + '.join(_tree_to_sql(lines, feature_names) for lines in tree_dumps)}) / {num_trees}D"
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending to an array is quadratic in the candidate count."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(
        sequence(lit(0), floor(log2(size(values) + 1))), values, add_shifted
    )


def _candidates(matches: Column, gaps: Column, path: Column) -> Column:
    """Build a candidate for each match: its `value`, the text since the previous match (`before`) and its `features`."""

    def build_candidate(match: Column, index: Column) -> Column:
        prefix = regexp_extract(match, _CANDIDATE_PREFIX, 0)
        before = concat(gaps[index], prefix)
        value = substr(match, F.length(prefix) + 1)
        return _let(
            struct(before.alias("before"), value.alias("value")),
            lambda candidate: candidate.withField(
                "features",
                build_candidate_features(
                    candidate.value, candidate.before, gaps[index + 1], path
                ),
            ),
        )

    return struct(
        transform(matches, build_candidate).alias("candidates"),
        element_at(gaps, -1).alias("rest"),
    )


def _extract_candidates(text: Column, path: Column) -> Column:
    """Extract the `candidates` and the text after the last one (`rest`). Text with no matches is scanned only once."""

    def build_from_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return _let(gaps, lambda gaps: _candidates(matches, gaps, path))

    return _let(
        regexp_extract_all(coalesce(text, lit("")), lit(CANDIDATE_PATTERN), 0),
        build_from_matches,
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Scan each row for secrets, adding `n_candidates`, `secrets` and the `redacted` text.

    Each secret has a zero-based `start` and a `length`, both in code points, and a `score`: the fraction of trees
    that voted for it, which is at least `threshold`. Secret values are not copied into the findings. Texts are
    scanned in full, including duplicate rows. Null text has no candidates and stays null; a null path is treated
    as empty.
    """
    path = lit("") if path_column is None else coalesce(named(path_column), lit(""))
    temp_column = get_unused_column_name(docs)
    scores = expr(f"transform({temp_column}.candidates.features, f -> {forest.vote})")
    # Explode a single-element array so the optimizer cannot inline the scan into each expression or filter that uses it.
    scanned = docs.withColumn(
        temp_column, explode(array(_extract_candidates(named(text_column), path)))
    )
    scored = scanned.withColumn(
        temp_column, explode(array(col(temp_column).withField("scores", scores)))
    )

    candidates, scores, trailing_text = (
        col(temp_column)[name] for name in ("candidates", "scores", "rest")
    )
    end_offsets = _prefix_sums(
        transform(
            candidates,
            lambda candidate: F.length(candidate.before) + F.length(candidate.value),
        )
    )

    def build_finding(end: Column, index: Column) -> Column:
        length = F.length(candidates[index].value)
        return struct(
            (end - length).alias("start"),
            length.alias("length"),
            scores[index].alias("score"),
        )

    def redact_candidate(candidate: Column, score: Column) -> Column:
        return concat(
            candidate.before,
            when(score >= threshold, REDACTION).otherwise(candidate.value),
        )

    results = struct(
        size(candidates).alias("n_candidates"),
        F.filter(
            transform(end_offsets, build_finding),
            lambda finding: finding.score >= threshold,
        ).alias("secrets"),
        concat(
            array_join(zip_with(candidates, scores, redact_candidate), ""),
            trailing_text,
        ).alias("redacted"),
    )
    return expand_struct(scored, results).drop(temp_column)
