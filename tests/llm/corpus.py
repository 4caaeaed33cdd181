"""Small made-up corpora with odd rows: nulls, empty texts, repeats, ties and long texts."""

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rnd, words):
    return " ".join("".join(rnd.choice(["ta", "re", "mo", "li", "sun", "ek"]) for _ in range(rnd.randint(1, 4)))
                    + rnd.choice(["", "", "", ",", ".\n"]) for _ in range(words))


def texts(seed=1, n=60):
    rnd = random.Random(seed)
    found = [prose(rnd, rnd.randint(1, 120)) for _ in range(n)]
    found += [found[3], found[3], found[5] + " more", found[7].upper(), found[8] + "\n" + found[9]]
    found += [None, "", " \n\t ", "a", "é " * 300, "Ǆ ß İ", "ha " * 2000, prose(rnd, 5000)]
    return found


def documents(spark, rows=None):
    """Documents with an extra column whose name operators also use for results."""
    rows = texts() if rows is None else rows
    data = [(i, t, "en", [None, "a", "b", "ž"][i % 4] if i > 30 else "a", len(t or "")) for i, t in enumerate(rows)]
    data += [(None, "no id", None, None, None)]
    return spark.createDataFrame([(*r, 1, 2, 3) for r in data], DOCUMENT + ", size int, score int, simhash int")
