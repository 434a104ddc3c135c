import pytest

#: Made-up rows: copies, nulls, empty and long texts, invented contact data, and columns named like results.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, key string, shard string, "
          "fingerprint string")

BASE = ("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi "
        "omega one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
        "eighteen nineteen twenty thirty forty fifty sixty seventy eighty")
TEXTS = [
    None, "", " \n\t ", "word", BASE, BASE, BASE.replace("kappa", "Kappa"), BASE + " end", "a b a b a b a b " * 30,
    "Mail a.b@c.example.org,x@y.z_q@r.s or +1 (212) 555-0100 now; 10.0.0.300 10.0.0.255 1.2.3.4.5.6.7.8",
    "cards 4111 1111 1111 1111 and 4111-1111-1111-1112 and 411111111111111111111111 é 378282246310005.",
    "Released under the MIT License. mit license MIT LICENSE cc by-nc and Apache License, apache license",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the Software), to deal in the Software without restriction.",
    "same line here twice\nsame line here twice\n\n#*$%&|<> symbols\n" + BASE, "ünïcode 世界  double  spaces\r\ntabs\there " * 40,
    "x" * 30_000, "1 " * 9_000, "One text ends.<|endoftext|> The next begins.",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", 0, "a", "b", "c", "d") for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, BASE, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
