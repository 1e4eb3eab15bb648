"""Entity resolution: assign one stable ID to all contact rows of the same manager.

Rows are first grouped into *mentions*: a name ignoring case and punctuation, a single-word name at one
location, or an office for unnamed rows. Mentions that the trained matcher accepts as a match are
linked, and each connected component inherits the ID that most of its rows had in the previous run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    nullif,
    sha2,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lotledger.functions.text import normalize_name
from lotledger.graph.components import connected_components
from lotledger.graph.typos import find_typo_pairs
from lotledger.models.matching import (
    build_upper_bound_features,
    build_signature,
    build_pair_features,
    build_profile,
)
from lotledger.operators.relational import (
    fan_out,
    join_on,
    keep_latest,
    spread,
    union_all,
    with_rank,
)
from lotledger.stores.tables import KeyedTable
from lotledger.workspace import materialize, materialize_as_table

IDENTITY_SCHEMA = "mention string, manager_id string, manager string"

# Blocks with at most this many names are scored without signature prefiltering.
MAX_SMALL_BLOCK_SIZE = 16
# Signatures are cheap to compare, so a large block is split into just a few slices of this many names.
SIGNATURES_PER_SLICE = 2000


def _office_key() -> Column:
    return concat("profile.phone", "profile.address")


def _is_full_name() -> Column:
    return array_size("profile.words") > 1


def _build_mentions(contacts: DataFrame) -> DataFrame:
    """Derive each row's `profile`, `spelling` and `mention`. A contact with no name or office gets its own mention."""
    location_suffix = concat(
        lit("@"), coalesce("profile.address", "profile.phone", lit(""))
    )
    name = concat("profile.name", when(_is_full_name(), "").otherwise(location_suffix))
    mention_keys = {
        "name": name,
        "office": _office_key(),
        "contact": "contact_id",
        "row": "row_no",
    }
    mention = coalesce(
        *(concat(lit(f"{kind}:"), value) for kind, value in mention_keys.items())
    )
    spelling = when(isnotnull("profile.name"), normalize_name("managing_agent"))
    profiles = materialize(
        contacts.select(
            "row_no", "contact_id", "managing_agent", build_profile().alias("profile")
        )
    )
    return profiles.select(
        "row_no", "profile", spelling.alias("spelling"), mention.alias("mention")
    )


def _pair_with_block_leaders(listings: DataFrame) -> DataFrame:
    """Pair each `listing` with the most frequent named listing (`other`) in each of its blocks, if their mentions differ."""
    words = col("profile.words")
    blocking_keys = concat(
        array(nullif(array_join(words, " "), lit("")), _office_key()),
        transform(
            coalesce(words, array()),
            lambda word: concat("profile.address", lit(":"), word),
        ),
    )
    hashed_keys = (xxhash64(name).alias(name) for name in ("block", "mention"))
    blocked = listings.withColumn("block", explode(array_compact(blocking_keys)))
    blocked = blocked.select(
        *hashed_keys, "listing", isnotnull("profile.name").alias("named")
    )
    leaders = (
        blocked.filter("named")
        .groupBy("block")
        .agg(
            F.max("listing").alias("other"),
            max_by("mention", "listing").alias("leader"),
        )
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it might broadcast a large side.
    leader_pairs = join_on(blocked, leaders.hint("merge"), ["block"])
    return materialize_as_table(leader_pairs.filter("mention != leader").drop("leader"))


def _pair_within_blocks(members: DataFrame, **fanout_options: int) -> DataFrame:
    """Pair each `mention` and `profile` with later ones in its `block` (`mention_b`, `b`), slicing large blocks."""
    right = members.select(
        "block", col("mention").alias("mention_b"), col("profile").alias("b")
    )
    return fan_out(members, right, ["block"], **fanout_options).filter(
        "mention < mention_b"
    )


def _find_follower_pairs(
    followers: DataFrame, listings: DataFrame, matcher: Column | None, threshold: float
) -> DataFrame:
    """Pair the named non-leader mentions in each block, returning their most frequent listings as `listing` and `other`.

    Large blocks, such as a shared mailing address, are prefiltered by comparing signatures in parallel slices. A pair
    is kept if the upper bound of its `matcher` score reaches `threshold`, so no pair the matcher would accept is lost.
    """
    members = (
        followers.filter("named")
        .groupBy("block", "mention")
        .agg(F.max("listing").alias("listing"))
    )
    block_sizes = members.groupBy("block").count().filter(col("count") > 1)
    members = materialize_as_table(
        join_on(members.drop("mention"), block_sizes, ["block"])
    )
    small_blocks = members.filter(col("count") <= MAX_SMALL_BLOCK_SIZE).select(
        "block", "listing"
    )
    pairs = small_blocks.join(small_blocks.toDF("block", "other"), "block")

    large_blocks = members.filter(col("count") > MAX_SMALL_BLOCK_SIZE)
    if not large_blocks.isEmpty():
        large_blocks = spread(
            join_on(large_blocks.select("block", "listing"), listings, ["listing"]),
            "listing",
        )
        signatures = large_blocks.select(
            "block", "listing", build_signature(col("profile"))
        ).toDF("block", "mention", "profile")
        candidates = _pair_within_blocks(
            materialize_as_table(signatures), slice_rows=SIGNATURES_PER_SLICE
        )
        candidates = candidates.withColumnsRenamed(
            {"mention": "listing", "profile": "a", "mention_b": "other"}
        )
        if matcher is not None:
            candidates = candidates.withColumn(
                "features", build_upper_bound_features(candidates.sparkSession, matcher)
            ).filter(matcher >= threshold)
        pairs = pairs.union(candidates.select(*pairs.columns))
    return pairs.filter("listing < other")


def _find_typo_candidates(listings: DataFrame) -> DataFrame:
    """Pair full names within two typos as `listing` and `other`: their most frequent listings, with an office if possible."""
    best_listing = coalesce(
        F.max(when(_office_key().isNotNull(), col("listing"))), F.max("listing")
    ).alias("listing")
    names = materialize_as_table(
        listings.filter(_is_full_name())
        .groupBy(col("profile.name").alias("key"))
        .agg(best_listing)
    )
    typo_pairs = join_on(
        find_typo_pairs(names), names.toDF("key_a", "listing"), ["key_a"]
    )
    return join_on(typo_pairs, names.toDF("key_b", "other"), ["key_b"])


def _candidates(
    listings: DataFrame, matcher: Column | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return distinct candidate pairs to score, as `mention_a`, `a`, `mention_b` and `b`.

    Listings are blocked on their name words, on office, and on address plus any single word. Each is
    paired with its block's most frequent listing, and the named mentions in a block with each other.
    Names within two typos are also paired, each using its most frequent listing. During pair
    generation, listings are represented by an integer rank that increases with frequency.
    """
    listings = with_rank(
        listings, ["count", "profile", "mention"], name="listing"
    ).drop("count")
    followers = _pair_with_block_leaders(listings)
    candidate_dfs = (
        followers,
        _find_follower_pairs(followers, listings, matcher, threshold),
        _find_typo_candidates(listings),
    )
    pair_keys = least("listing", "other").alias("listing_a"), greatest(
        "listing", "other"
    ).alias("listing_b")
    pairs = materialize_as_table(
        union_all([df.select(*pair_keys) for df in candidate_dfs]).distinct()
    )
    for side in "ab":
        profiles = listings.select("listing", "mention", "profile").toDF(
            f"listing_{side}", f"mention_{side}", side
        )
        pairs = join_on(pairs, profiles, [f"listing_{side}"])
    return pairs.select("mention_a", "a", "mention_b", "b")


def _build_match_edges(
    listings: DataFrame, mentions: DataFrame, matcher: Column, threshold: float
) -> DataFrame:
    """Build an edge (`a`, `b`) from each mention to its highest-ranked match, if that match outranks it.

    Allowing one outgoing edge per mention prevents an ambiguous name from merging two companies it resembles.
    """
    a, b = col("a"), col("b")
    # The labeled pairs include few different companies with similar names, so the matcher would not separate them.
    is_different_office = coalesce(
        (a["address"] != b["address"]) & (a["phone"] != b["phone"]), lit(False)
    )
    pairs = (
        _candidates(listings, matcher, threshold)
        .filter(~is_different_office)
        .withColumn("features", build_pair_features())
    )
    # Exploding a single-element array stops the optimizer from inlining the features into each matcher term.
    pairs = pairs.select(
        "mention_a", "mention_b", explode(array("features")).alias("features")
    )
    matches = materialize_as_table(pairs.filter(matcher >= threshold).drop("features"))
    rank_keys = mentions.select("mention", struct("located", "rows", "mention"))
    for side in "ab":
        matches = join_on(
            matches, rank_keys.toDF(f"mention_{side}", side), [f"mention_{side}"]
        )
    return matches.groupBy(least(a, b)["mention"].alias("a")).agg(
        F.max(greatest(a, b))["mention"].alias("b")
    )


def _inherit_manager_ids(
    components: DataFrame, previous_identities: DataFrame
) -> DataFrame:
    """Return the existing `manager_id` each `component` inherits. If an identity splits, the largest part keeps the ID."""
    overlaps = (
        components.join(previous_identities.select("mention", "manager_id"), "mention")
        .groupBy("component", "manager_id")
        .agg(F.sum("rows").alias("rows"), F.min("mention").alias("mention"))
    )
    largest_overlaps = keep_latest(overlaps, ["manager_id"], ["rows", "mention"])
    return keep_latest(largest_overlaps, ["component"], ["rows", "mention"]).select(
        "component", "manager_id"
    )


def resolve(
    contacts: DataFrame,
    match_probability: Column,
    table: KeyedTable,
    threshold: float = 0.5,
) -> DataFrame:
    """Map each `row_no` to a `manager_id` and that manager's most frequent spelling, upserting identities into `table`.

    `match_probability` must increase monotonically with a weighted sum of `features`, as the result of `fit_matcher` does.
    """
    contact_mentions = _build_mentions(contacts)
    listings = materialize(contact_mentions.groupBy("mention", "profile").count())
    spellings = contact_mentions.groupBy("mention", "spelling").agg(
        count("*").alias("rows"), count(_office_key()).alias("located")
    )
    mentions = materialize(
        spellings.groupBy("mention").agg(
            F.sum("rows").alias("rows"),
            bool_or(isnotnull("spelling") & (col("located") > 0)).alias("located"),
            F.max(when(isnotnull("spelling"), struct("rows", "spelling"))).alias(
                "usual"
            ),
        )
    )
    edges = _build_match_edges(listings, mentions, match_probability, threshold)
    components = mentions.join(
        connected_components(edges).toDF("mention", "component"), "mention", "left"
    )
    components = materialize(
        components.withColumn("component", coalesce("component", "mention"))
    )

    new_id = substring(
        sha2(concat(lit(f"{table.next_commit()}:"), F.min("mention")), 256), 1, 24
    )
    identities = components.groupBy("component").agg(
        new_id.alias("new_id"), F.max("usual")["spelling"].alias("manager")
    )
    identities = identities.join(
        _inherit_manager_ids(components, table.read()), "component", "left"
    )
    identities = identities.withColumn("manager_id", coalesce("manager_id", "new_id"))
    table.upsert(join_on(components, identities, ["component"]))
    return join_on(contact_mentions, table.read(), ["mention"]).select(
        "row_no", "manager_id", "manager"
    )


def compute_pairwise_metrics(
    resolved: DataFrame, labeled_pairs: DataFrame
) -> dict[str, float | None]:
    """Compute pairwise precision and recall of the resolved identities against the `same_manager` labels."""
    for side in "ab":
        ids = resolved.select("row_no", "manager_id").toDF(f"row_no_{side}", side)
        labeled_pairs = join_on(labeled_pairs, ids, [f"row_no_{side}"])
    predicted_match = col("a") == col("b")
    true_match = col("same_manager")
    metrics = labeled_pairs.agg(
        count("*").alias("test_rows"),
        try_divide(
            count_if(predicted_match & true_match), count_if(predicted_match)
        ).alias("precision"),
        try_divide(count_if(predicted_match & true_match), count_if(true_match)).alias(
            "recall"
        ),
    )
    return metrics.first().asDict()
