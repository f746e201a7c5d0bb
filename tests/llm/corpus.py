"""Small document tables built inside the tests, odd rows included."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"

# made-up texts: null, empty, blank, repeated, very long, and odd characters
ODD_TEXTS = [None, "", "   \n\t ", "one", "one", "One two three", "one two  three", "x" * 30000,
             "word " * 20000, "áé <|endoftext|> it's 1234\r\n\r\n done", "漢字かな 한글 🙂 \x00 \x85 end"]


def documents(spark, texts, sources=None, first_id=0):
    sources = sources or ["s"] * len(texts)
    rows = [(first_id + i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
