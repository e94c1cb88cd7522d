"""Small corpora for the tests. All texts, names and keys in them are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, rows, schema=SCHEMA):
    """``rows`` of (doc_id, text) or (doc_id, text, lang, source) over several partitions."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else None, r[3] if len(r) > 3 else None, len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, schema).repartition(3)


def prose(n, seed=0, words=("ana", "bo", "cile", "dun", "efi", "gora", "hu", "iks", "jole", "ka", "lun", "mi", "nor")):
    """``n`` words drawn from a few made-up ones."""
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(90)) * (draw.random() < 0.5) for _ in range(n))


#: What every operator must survive: null, empty, white space only, no letters, a very long text,
#: characters beyond ASCII, repeated rows and a missing id.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "12 34 !?"), (5, prose(30_000, 5)), (6, "Éa \U0001F600 ñ\u00a0ß ſK"),
       (7, "same row"), (7, "same row"), (None, "without id"), (8, "\n\n\n")]
