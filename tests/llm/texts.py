"""Made-up documents with odd rows: NULLs, empty and long texts, repeated rows,
and columns whose names the operators might use themselves."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, digest string, component_id long, leaks int, taken int"


def rows(texts, start=1):
    return [(start + i, t, "en", "a", len(t) if t is not None else None, "k", "d", 7, 1, 2) for i, t in enumerate(texts)]


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    base = " ".join(f"word{i}" for i in range(60))
    own = rows([base, base + " extra", base.upper(), None, "", " \n\t", "short one", "x" * 300_000, "ünï 日本語 \x00 text", base.replace("word5 ", "other ")])
    return documents(spark, [*own, own[0], own[0], (None, base, None, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None, None)])
