"""Language identification: phrases against a plain search in the sample, and predictions on made-up languages."""

import random


from strongbox.llm import languages

COLUMNS = "doc_id bigint, text string, lang string, score string"


def made_up(draw, syllables, words):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


def corpus(draw):
    tongues = {"aa": ["ka", "lo", "mi", "te"], "bb": ["sch", "un", "ger", "ei"], "中文": list("中文字母语言")}
    return [(i, made_up(draw, tongues[lang], 40), lang, "x") for i, lang in enumerate(draw.choices(list(tongues), k=200))]


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(5)
    docs = spark.createDataFrame(corpus(draw), COLUMNS)
    model = languages.train(docs)
    parts = {}
    for row in languages.samples(docs).collect():
        parts.setdefault(row["lang"], []).append(row["sample"])
    texts = ["", "kalomi teka!", "UNGER ei schun", "中字 语言 xyz", made_up(draw, ["ka", "un", "ger", "中"], 400)]
    read = [languages._symbols(t, model.symbols) for t in texts]
    found = languages.phrases(read, model)
    for column, lang in enumerate(model.languages):
        sample = bytes(s for part in sorted(parts[lang]) for s in [*languages._symbols(part, model.symbols).tolist(), languages.GAP])
        for text, counts in zip(read, found):
            slow = 0
            for start in range(0, len(text), languages.BLOCK):
                block = bytes(text[start : start + languages.BLOCK].tolist())
                begin = 0
                while begin < len(block):
                    end = begin + 1
                    while end < len(block) and block[begin : end + 1] in sample:
                        end += 1
                    slow, begin = slow + 1, end
            assert counts[column] == slow


def test_predictions_and_odd_rows(spark):
    rows = corpus(random.Random(6))
    odd = [(None, None, "aa", "x"), (1, "", None, "x"), (1, " 12 -- !", "aa", "x"), (1, "lomika tekami", None, "x"), (1, "sch" * 50_000, None, "x"), (1, "語", None, "x")]
    model = languages.train(spark.createDataFrame(rows[:100] + odd + [rows[0]] * 50, COLUMNS))
    got = languages.identify(spark.createDataFrame(rows[100:] + odd, COLUMNS).coalesce(1), model).collect()
    assert [r["lang_pred"] for r in got[:100]] == [lang for _, _, lang, _ in rows[100:]]
    assert [r["lang_pred"] for r in got[100:105]] == ["und", "und", "und", "aa", "bb"]
    assert got[105]["lang_pred"] in model.languages
    assert all(0 <= r["score"] <= 1 for r in got)


def test_nothing_learned_and_nothing_read(spark):
    empty = spark.createDataFrame([], COLUMNS)
    model = languages.train(empty)
    assert languages.identify(empty, model).count() == 0
    row = languages.identify(spark.createDataFrame([(1, "kalo", None, "x")], COLUMNS), model).first()
    assert (row["lang_pred"], row["score"]) == ("und", 0.0)
