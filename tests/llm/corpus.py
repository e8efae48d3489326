"""Small corpora for tests: all texts are made up."""

import random

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge maple north ocean pearl quartz ridge shore thorn".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, version string, hash string, line_no int"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def texts() -> dict[int, str | None]:
    shared = prose(1, 60)
    return {
        0: f"{prose(2, 30)}\n{shared}\n{prose(3, 10)}",
        1: f"{prose(4, 7)} {shared}\t{prose(5, 25)}",
        2: None,
        3: "",
        4: " \n\t\n",
        5: shared,
        6: "one line here é\nONE LINE HERE é\n one line here É\nshort\nshort",
        7: "one line here é \r\nshort\n\n" + "tick tock " * 60,
        8: "again " * 45,
        9: prose(6, 3000),
        10: f"{prose(7, 15)} {prose(6, 3000)[500:900]} 日本語のテキスト 🙂 {prose(8, 12)}",
        11: "x" * 700,
        12: "word",
        13: "Ünï ça va <|endoftext|> it's   fine.  ok, " + prose(9, 5),
    }


def documents(spark, rows=None):
    """The texts as ``documents``, with columns whose names clash with those
    that the operators use inside. Texts 5 and 12 occur twice under new ids."""
    if rows is None:
        rows = [*texts().items(), (20, texts()[5]), (21, "word")]
    table = [(i, t, "en" if i % 3 else None, f"src{i % 4}" if i % 5 else None, len(t or ""), "v", "h", 1) for i, t in rows]
    return spark.createDataFrame(table, SCHEMA)
