import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Made-up prose of n words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(("ta", "re", "mo", "li", "su")) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls, empty, blank, repeated and very long texts, and repeated or missing ids."""
    rows = [(i, prose(i, 30 + i), "en" if i % 3 else "de", f"s{i % 7}", 1) for i in range(40)]
    rows += [(40, None, None, None, None), (41, "", "en", "s1", 0), (42, " \n\t ", "en", "s1", 4), (43, "Word", "en", None, 4),
             (44, prose(3, 33), "en", "s2", 1), (45, prose(99, 30_000), "de", "s0", 1), (None, prose(50, 20), "en", "s3", 1),
             (1, prose(1, 31), "en", "s1", 1), (46, "É ß 漢字 \x01 <|endoftext|> don't 12,5 The THE, end. ΟΔΟΣ. İs, e\u0301t, a., ., x!, İ", "fr", "s4", 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
