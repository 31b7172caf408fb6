"""Small hand-made corpora with known results (all rows are made up for the tests)."""

TRAIN = [
    ("a1", "AUSTR", "wool wheat wool sydney"),
    ("a2", "AUSTR", "wool bank sydney"),
    ("a3", "AUSTR", "wheat bank wool"),
    ("b1", "BRAZ", "coffee bank"),
    ("c1", "CANA", "oil wheat"),
    ("c2", "CANA", "oil bank ottawa"),
]
TEST = [
    ("t1", "AUSTR", "wool sydney"),
    ("t2", "AUSTR", "wool zzz zzz zzz zzz"),
    ("t3", "BRAZ", "coffee coffee bank"),
    ("t4", "CANA", "oil ottawa"),
    ("t5", "CANA", "wheat bank"),
]
# Scores computed with exact fractions, rounded to 6 decimals.
SCORES = {
    "t1": {"AUSTR": -3.651524, "BRAZ": -6.186209, "CANA": -6.068426},
    "t2": {"AUSTR": -13.249776, "BRAZ": -12.777882, "CANA": -13.523146},
    "t3": {"AUSTR": -8.094175, "BRAZ": -6.303992, "CANA": -7.860185},
    "t4": {"AUSTR": -6.359574, "BRAZ": -6.186209, "CANA": -4.276666},
    "t5": {"AUSTR": -4.162349, "BRAZ": -5.493061, "CANA": -4.682131},
}
PREDICTED = {"t1": "AUSTR", "t2": "BRAZ", "t3": "BRAZ", "t4": "CANA", "t5": "AUSTR"}
METRICS = {
    "AUSTR": (1, 1, 1, 2, 0.5, 0.5, 0.5),
    "BRAZ": (1, 0, 1, 3, 0.5, 1.0, 2 / 3),
    "CANA": (1, 1, 0, 3, 1.0, 0.5, 2 / 3),
}


def docs(spark, rows):
    """``doc_id, label, text`` with one term per line."""
    return spark.createDataFrame([(d, lab, "\n".join(t.split()) + "\n") for d, lab, t in rows],
                                 "doc_id string, label string, text string")
