import math
import random
import zlib
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length

from lotledger.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from lotledger.operators.relational import create_literal_df
from tests.llm.corpus import (
    documents,
    keeps_clashes,
    make_edge_case_texts,
    prose,
    add_conflicting_columns,
)
from tests.support import get_sample_dir, read_table_rows


def plain_digest(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 128
    padded = bytes(4) + data
    for pos in range(4, len(padded)):
        for salt, (lag_a, lag_b) in enumerate(combinations(range(1, 5), 2), start=1):
            hashed = (
                (
                    padded[pos]
                    | padded[pos - lag_a] << 8
                    | padded[pos - lag_b] << 16
                    | salt << 24
                )
                * 0x9E3779B1
                % 2**32
            )
            counts[(hashed ^ hashed >> 15) * 0x9E3779B1 % 2**32 >> 25] += 1
    quartiles = sorted(counts)[31:96:32]
    ratios = "".join(
        f"{15 * quartile // max(quartiles[2], 1):x}" for quartile in quartiles[:2]
    )
    buckets = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    return f"{zlib.crc32(data) % 256:02x}{math.ceil(math.log(len(data) + 1, 1.3)):02x}{ratios}{buckets:064x}"


def compute_reference_distance(left: str, right: str) -> int:
    header_diffs = [
        abs(int(left[start:end], 16) - int(right[start:end], 16))
        for start, end in ((2, 4), (4, 5), (5, 6))
    ]
    bucket_diffs = [
        abs((int(left[6:], 16) >> bit & 3) - (int(right[6:], 16) >> bit & 3))
        for bit in range(0, 256, 2)
    ]
    costs = [diff if diff <= 1 else 12 * (diff - 1) for diff in header_diffs] + [
        [0, 1, 2, 6][diff] for diff in bucket_diffs
    ]
    return min((left[:2] != right[:2]) + sum(costs), MAX_DISTANCE)


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        *make_edge_case_texts()[:5],
        prose(rng, 15_000),
        *(prose(rng, num_words) for num_words in range(1, 40)),
        "x",
    ]
    actual = with_fingerprints(
        add_conflicting_columns(documents(spark, enumerate(texts), 1), "fingerprint")
    ).collect()
    assert {row.doc_id: row.fingerprint for row in actual} == dict(
        enumerate(map(plain_digest, texts))
    )
    assert (
        all(map(keeps_clashes, actual))
        and with_fingerprints(documents(spark, [])).collect() == []
    )


def test_distance_matches_reference_implementation(spark):
    rng = random.Random(0)
    base_text = prose(rng, 150)
    digests = [
        plain_digest(text)
        for text in (
            "",
            "x",
            *(base_text + prose(rng, num_words) for num_words in (0, 0, 2, 20, 400)),
        )
    ]
    pairs_df = create_literal_df(
        spark, [*combinations(digests, 2), (digests[0], None)], "a string, b string"
    )
    actual = [
        row[0]
        for row in pairs_df.select(fingerprint_distance(col("a"), col("b"))).collect()
    ]
    assert actual == [
        *(compute_reference_distance(*pair) for pair in combinations(digests, 2)),
        None,
    ]
    assert {0, MAX_DISTANCE} < set(actual)


def test_similarity_decreases_as_longer_suffix_is_replaced(spark):
    texts = [
        row["text"]
        for row in read_table_rows(get_sample_dir("sf0.001"), "documents")
        if row["n_chars"] > 1500
    ][:40]
    rows = [
        (original[:1500], replacement[:1500])
        for original, replacement in zip(texts, texts[1:])
    ]
    rows.append((make_edge_case_texts()[-1], "".join(texts) * 10))
    pairs_df = create_literal_df(spark, rows, "one string, other string")

    def similarity_after_replacing(fraction: float):
        prefix_length = (length("one") * (1 - fraction)).cast("int")
        edited = concat(
            F.left("one", prefix_length), F.left("other", length("one") - prefix_length)
        )
        return fingerprint_similarity(fingerprint(col("one")), fingerprint(edited))

    scores = pairs_df.select(
        *map(similarity_after_replacing, (0, 0.02, 0.4, 1))
    ).collect()
    assert all(
        unchanged == 1 and minor_edit > max(major_edit, 0.8)
        for unchanged, minor_edit, major_edit, _ in scores
    )
    assert sum(
        major_edit > fully_replaced for *_, major_edit, fully_replaced in scores
    ) >= 0.9 * len(scores)
