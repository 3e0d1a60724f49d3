"""Small documents for the tests, odd rows included. All texts are made up."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, row int"
SPACE = "\x20\x09-\x0d"


def words(text):
    return re.findall(f"[^{SPACE}]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus(seed=1, n=60):
    """Texts that share passages and differ in few words, with null, blank, repeated, very short and long ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "naïve", "字", "X*", "a#b", "The"]
    draw = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passage, texts = draw(40), []
    for i in range(n):
        own = draw(rng.randint(1, 160))
        if i % 5 == 0 and texts:
            own = list(texts[-1])
            own[rng.randrange(len(own))] = "changed"
        if i % 7 == 0:
            own[len(own) // 2 : len(own) // 2] = passage
        texts.append(own)
    rows = [(i, rng.choice([" ", "  ", "\n", "\t"]).join(t), "en", f"s{i % 3}", 0, "clash", i) for i, t in enumerate(texts)]
    rows += [(n, None, None, None, None, None, None), (n + 1, "", "en", "s0", 0, "", 0), (n + 2, " \n\t ", "en", "s0", 3, "", 0),
             (n + 3, "one", "en", "s1", 3, "", 0), (n + 4, "one", "en", "s1", 3, "", 0), (n + 5, " ".join(draw(30) * 200), "en", "s1", 3, "", 0)]
    return rows


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
