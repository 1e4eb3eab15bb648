"""Predict whether two contact rows refer to the same manager, training on manually labeled pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    bit_count,
    call_function,
    col,
    isnotnull,
    least,
    length,
    lit,
    lower,
    nullifzero,
    pmod,
    reduce,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lotledger.functions.text import (
    build_address_key,
    is_blank,
    jaccard_similarity,
    name_key,
    normalize_name,
    phone_key,
    trigrams,
)
from lotledger.models import training
from lotledger.models.training import Predictions
from lotledger.operators.relational import join_on, create_literal_df
from lotledger.workspace import materialize

# These suffixes indicate a company's legal form and do not help identify it.
LEGAL_SUFFIXES = ("co", "corp", "corporation", "inc", "llc", "llp", "lp", "ltd")

# Number of 64-bit integers used to encode a name's trigrams and words in a signature.
SIGNATURE_WIDTHS = {"grams": 8, "words": 2}


def build_profile() -> Column:
    """Build the struct of comparison fields for a prepared contact. A field is null if its source value is missing."""
    name = when(~is_blank("managing_agent"), normalize_name("managing_agent"))
    words = regexp_extract_all(
        replace(lower(name), lit(".")), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0
    )
    return struct(
        name_key(name).alias("name"),
        sort_array(array_except(words, lit(list(LEGAL_SUFFIXES)))).alias("words"),
        build_address_key("mailing_address").alias("address"),
        phone_key("phone").alias("phone"),
    )


def _extract_digits(name: Column) -> Column:
    return regexp_replace(name, "[^0-9]+", "")


def _assemble_features(
    name_features: list[Column],
    is_name_missing: Column,
    address_similarity: Column,
    same_phone: Column,
) -> Column:
    office_features = [
        address_similarity,
        1 - address_similarity,
        same_phone,
        ~same_phone,
    ]
    return training.feature_array(
        [
            *name_features,
            is_name_missing,
            *office_features,
            *(when(is_name_missing, feature) for feature in office_features),
        ]
    )


def build_pair_features() -> Column:
    """Build symmetric similarity features for the profiles `a` and `b`."""
    a, b = col("a"), col("b")
    name_similarity = jaccard_similarity(trigrams(a["name"]), trigrams(b["name"]))
    address_similarity = jaccard_similarity(
        trigrams(a["address"]), trigrams(b["address"])
    )
    words = a["words"], b["words"]
    is_word_subset = array_size(array_intersect(*words)) == nullifzero(
        least(*map(array_size, words))
    )
    digits_differ = _extract_digits(a["name"]) != _extract_digits(b["name"])
    name_features = [
        name_similarity,
        jaccard_similarity(*words),
        is_word_subset,
        a["name"] == b["name"],
        digits_differ,
    ]
    return _assemble_features(
        name_features,
        a["name"].isNull() | b["name"].isNull(),
        address_similarity,
        a["phone"] == b["phone"],
    )


def build_signature(profile: Column) -> Column:
    """Encode a profile that has a name as a compact signature. Each trigram and word of the name flips one bit."""
    name = profile["name"]
    one = lit(1).cast("bigint")

    def build_bitmap(values: Column, index: int, width: int) -> Column:
        bucket_hashes = F.filter(
            transform(values, lambda value: xxhash64(value)),
            lambda h: pmod(h, width) == index,
        )
        bits = transform(
            bucket_hashes,
            lambda h: call_function("shiftleft", one, shiftright(h, 58).cast("int")),
        )
        return reduce(bits, one - 1, lambda acc, bit: acc.bitwiseXOR(bit))

    text_fields = {
        "name": name,
        "digits": _extract_digits(name),
        "address": profile["address"],
        "phone": profile["phone"],
    }
    fields = [
        when(text.isNotNull(), xxhash64(text)).alias(field)
        for field, text in text_fields.items()
    ]
    for field, values in {"grams": trigrams(name), "words": profile["words"]}.items():
        width = SIGNATURE_WIDTHS[field]
        fields.append(array_size(values).alias(field))
        fields.extend(
            build_bitmap(values, index, width).alias(f"{field}{index}")
            for index in range(width)
        )
    return struct(*fields, (length(profile["address"]) >= 3).alias("has_address_grams"))


def build_upper_bound_features(
    spark: SparkSession, match_probability: Column
) -> Column:
    """Build features from the signatures `a` and `b` whose match score is an upper bound on that of the full profiles.

    Each differing bit implies a trigram or word found in only one name, so the Hamming distance bounds their similarity.
    The matcher must increase monotonically with a weighted sum of its features, as those from `fit_matcher` do. It is
    probed once for the sign of each similarity's weight, so the bound holds even if it matches on office alone.
    """
    a = col("a")
    b = col("b")
    false_lit = lit(False)
    bounded_features = ("grams", "words", "shortened", "address")
    *name_features, address_similarity = (
        (col("raised") == feature).cast("double") for feature in bounded_features
    )
    probes = create_literal_df(
        spark, zip(("nothing", *bounded_features)), "raised string"
    )
    probes = probes.withColumn(
        "features",
        _assemble_features(
            [*name_features, false_lit, false_lit],
            false_lit,
            address_similarity,
            false_lit,
        ),
    )
    scores = dict(probes.select("raised", match_probability).collect())
    best_case = {
        feature: float(scores[feature] >= scores["nothing"])
        for feature in bounded_features
    }

    def hamming_distance(field: str) -> Column:
        bitmap_fields = (f"{field}{index}" for index in range(SIGNATURE_WIDTHS[field]))
        return sum(bit_count(a[name].bitwiseXOR(b[name])) for name in bitmap_fields)

    def similarity_bound(field: str) -> Column:
        return (
            try_divide(
                a[field] + b[field] - hamming_distance(field),
                a[field] + b[field] + hamming_distance(field),
            )
            * best_case[field]
        )

    subset_bound = when(
        hamming_distance("words") <= F.abs(a["words"] - b["words"]),
        best_case["shortened"],
    )
    name_features = [
        similarity_bound("grams"),
        similarity_bound("words"),
        subset_bound,
        a["name"] == b["name"],
        a["digits"] != b["digits"],
    ]
    address_similarity = when(a["address"] == b["address"], 1.0).when(
        a["address"] != b["address"], best_case["address"]
    )
    has_address_grams = a["has_address_grams"] | b["has_address_grams"]
    return _assemble_features(
        name_features,
        false_lit,
        when(has_address_grams, address_similarity),
        a["phone"] == b["phone"],
    )


def build_labeled_pairs(reviews: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build `features` for labeled and pending pairs whose two rows exist. A third of the labeled pairs is held out."""
    pairs = reviews
    for side in "ab":
        side_contacts = contacts.select(
            col("row_no").alias(f"row_no_{side}"),
            "managing_agent",
            "mailing_address",
            "phone",
        )
        pairs = join_on(pairs, side_contacts, [f"row_no_{side}"]).select(
            *pairs.columns, build_profile().alias(side)
        )
    split = training.used_for(
        isnotnull("same_manager"), least("row_no_a", "row_no_b") % 3 == 0
    )
    features = build_pair_features().alias("features")
    return materialize(
        pairs.select("review_id", "same_manager", split.alias("used_for"), features)
    )


def fit_matcher(pairs: DataFrame) -> Column:
    """Fit the matcher and return the match probability as an expression over `features`."""
    return training.fit_logistic_regression(pairs, col("same_manager"))


def score_reviews(reviews: DataFrame, contacts: DataFrame) -> Predictions:
    pairs = build_labeled_pairs(reviews, contacts)
    scored = pairs.withColumn("probability", fit_matcher(pairs)).drop("features")
    return Predictions(
        scored, training.evaluate_probabilities(scored, col("same_manager"))
    )
