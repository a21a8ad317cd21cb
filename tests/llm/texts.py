"""Made-up documents for the tests, odd rows included."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
# Columns whose names the operators use for results and on the way.
EXTRA = ("keep_id", "hash", "digest", "row", "rank", "key", "word", "batch", "spans", "quality",
         "component_id", "length", "piece", "label", "content", "train")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(n, seed):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(["ka", "lo", "mi", "ter", "sun", "ve"], k=rnd.randint(1, 4)))
                    for _ in range(n))


def odd_documents(spark, texts=(), repeat=True):
    """The given texts, then a null, empty, blank and long one, ties and a repeated row."""
    texts = [*texts, None, "", " \t\n ", "É", prose(30_000, 0), "x" * 50_000, "same text", "same text"]
    rows = [(i, t, "en", f"s{i % 3}", None if i == 2 else len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:] * repeat,
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return docs.selectExpr("*", *[f"'clash' as {name}" for name in EXTRA])
