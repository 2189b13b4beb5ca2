"""Hash keys, composite keys and hashdiffs against hashlib digests of hand-written texts."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vaultline.functions.hashing import HashSpec, composite_hash_key, hash_key, hashdiff, hashdiff_text


def sha1(text):
    return None if text is None else hashlib.sha1(text.encode()).digest()


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("h")).first().h


@pytest.mark.parametrize("value,text", [("1", "1"), (" 1 ", "1"), (" abc ", "ABC"), ("ABC", "ABC"),
                                        (None, None), ("", None), ("  ", None), ("straße", "STRASSE")])
def test_hash_key_normalises_text(spark, value, text):
    got = one(spark, hash_key("k"), "k string", (value,))
    assert (None if got is None else bytes(got)) == sha1(text)


@pytest.mark.parametrize("a,b,text", [("1", "2", "1^2"), ("2", "1", "2^1"), ("1", "23", "1^23"), ("12", "3", "12^3"),
                                      ("1", None, "1^-1"), ("1", "-1", "1^-1"), ("a^b", "c", "A^B^C"),
                                      ("a", "b^c", "A^B^C"), (None, None, None), ("-1", "-1", None)])
def test_composite_key_placeholder_rules(spark, a, b, text):
    got = one(spark, composite_hash_key(["a", "b"]), "a string, b string", (a, b))
    assert (None if got is None else bytes(got)) == sha1(text)


def test_hashdiff_sorts_columns_and_never_null(spark):
    assert bytes(one(spark, hashdiff(["b", "a"]), "b string, a string", ("2", "1"))) == sha1("1^2")
    assert bytes(one(spark, hashdiff(["a"]), "a string", (None,))) == sha1("-1")
    assert bytes(one(spark, hashdiff(["a", "b"]), "a string, b string", (None, None))) == sha1("-1^-1")


def test_typed_values_hash_as_plain_text(spark):
    df = spark.createDataFrame([(0, 899)], "o bigint, c bigint").select(
        composite_hash_key(["o", "c"]).alias("h"),
        hashdiff_text({"O_ORDERDATE": F.lit("1998-10-03").cast("date"), "O_ORDERPRIORITY": F.lit("5-LOW"),
                       "O_ORDERSTATUS": F.lit("P"), "O_TOTALPRICE": F.lit("112946.26").cast("decimal(12,2)")}).alias("t"))
    r = df.first()
    assert bytes(r.h).hex() == "431ccaf25dd287bb878bdc554239ff1fe2431740"
    assert r.t == "1998-10-03^5-LOW^P^112946.26"
    assert hashlib.sha1(r.t.encode()).hexdigest() == "a52265ff5ae7078cee1303abb7026d5abbe6e7cb"


def test_md5_setting_and_unknown_algorithm(spark):
    got = one(spark, hash_key("k", HashSpec(algorithm="md5")), "k string", ("1",))
    assert bytes(got) == hashlib.md5(b"1").digest()
    with pytest.raises(ValueError):
        HashSpec(algorithm="sha256")
