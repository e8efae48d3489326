"""Column expressions on small rows built here, including odd ones."""

import hashlib

from pyspark.sql import functions as F

from recordflow.functions.contact import (
    email_normalized,
    email_valid,
    phone_digits,
    phone_extension,
    phone_national,
    website_host,
)
from recordflow.functions.fingerprint import record_fingerprint
from recordflow.functions.geo import geo_valid, haversine_km, parse_decimal
from recordflow.functions.render import mask_email, mask_phone, render_prompt, render_record
from recordflow.functions.replies import bullet_text, emails_in, is_bullet, phone_count
from recordflow.functions.text import upper_full
from recordflow.functions.web import hour_start, url_host
from recordflow.schemas import RAW_SCHEMA


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_upper_full_unicode(spark):
    got = one_col(spark, ["José", "straße", "  a  b ", None, "澄明 x", "ẞig"], upper_full)
    assert got == ["JOSÉ", "STRASSE", "  A  B ", None, "澄明 X", "ẞIG"]


def test_email_rules(spark):
    values = [" A.B@Mail.Example ", "a@b", "a@@b.c", "@b.c", "a b@c.d", "a@b..c", "a@.b.c", "", None, "x@y.z"]
    assert one_col(spark, values, email_valid) == [True, False, False, False, False, False, False, False, False, True]
    assert one_col(spark, [" A.B@Mail.Example "], email_normalized) == ["a.b@mail.example"]


def test_phone_parts(spark):
    values = ["1-472-463-4467 x93128", "(214)415-3343", "+1 382 845 6600", "463.753.3129 X7", "12345", "555-0100x"]
    assert one_col(spark, values, phone_digits) == ["14724634467", "2144153343", "13828456600", "4637533129", "12345", "5550100"]
    assert one_col(spark, values, phone_national) == ["4724634467", "2144153343", "3828456600", "4637533129", None, None]
    assert one_col(spark, values, phone_extension) == ["93128", None, None, "7", None, None]


def test_website_host(spark):
    values = ["HTTP://www.Site.Example/", "https://a.b//", "site.example", " www. ", "http://", None]
    assert one_col(spark, values, website_host) == ["site.example", "a.b", "site.example", None, None, None]


def test_geo_parsing(spark):
    assert one_col(spark, [" 12.5 ", "-90", "N/A", "", "1e3", ".5", "+3."], parse_decimal) == [12.5, -90.0, None, None, None, 0.5, 3.0]
    df = spark.createDataFrame(
        [(("10", "20"),), (("91", "0"),), (("0", "-180"),), (("x", "1"),), (None,)], "g struct<lat:string,lng:string>"
    )
    assert [r[0] for r in df.select(geo_valid("g")).collect()] == [True, False, True, False, False]


def test_haversine_quarter_meridian(spark):
    df = spark.createDataFrame([(0.0, 0.0, 90.0, 0.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert abs(km - 6371.0088 * 3.141592653589793 / 2) < 1e-6


def test_render_record_verbatim_and_none(spark):
    # Made-up contact rows for the test.
    df = spark.createDataFrame([(1, "A {x} %s", None, None, "w")], "id bigint, name string, email string, phone string, website string")
    rec = df.select(render_record()).first()[0]
    assert rec == "\nCustomer ID: 1\nCustomer Name: A {x} %s\nEmail: None\nPhone: None\nWebsite: w\n"
    p = df.select(render_prompt(F.lit("T"))).first()[0]
    assert p == "\nSummarize the following customer data\nin 5 concise bullet points.\n\nT\n"


def test_masks(spark):
    assert one_col(spark, ["john@x.org", "a@b@c.d", "nobody", "", None], mask_email) == ["j***@x.org", "a***@c.d", "***", "***", None]
    assert one_col(spark, ["555-123-4567", "12", "(1) 23-4567 x12", None], mask_phone) == ["###-###-4567", "12", "(#) ##-##67 x12", None]


def test_bullets_and_pii(spark):
    lines = ["- a", "  * b", "• c", "12. d", "1.e", "-x", "text"]
    assert one_col(spark, lines, is_bullet) == [True, True, True, True, False, False, False]
    assert one_col(spark, ["  -  spaced  "], bullet_text) == ["spaced"]
    # Made-up reply text with contact data in it.
    text = "Mail a.b+c@x.example.org or (555) 123-4567; not 12-34; x@y"
    assert one_col(spark, [text], emails_in) == [["a.b+c@x.example.org"]]
    assert one_col(spark, [text], phone_count) == [1]


def test_fingerprint_matches_python(spark):
    row = (7, "N", None, "e", "p", "w", None, ("s", None, "c", "z", ("1", None)), 1, 2, None)
    df = spark.createDataFrame([row], RAW_SCHEMA)
    got = df.select(record_fingerprint()).first()[0]
    leaves = ["N", None, "e", "p", "w", None, None, None, "s", None, "c", "z", "1", None]
    want = hashlib.sha256("\u001f".join("\\N" if v is None else v for v in leaves).encode()).hexdigest()
    assert got == want


def test_url_host_and_hour(spark):
    urls = ["https://API.x.test/v2?a=1 ", " http://u@h.example:8080/p", "nothing", None]
    assert one_col(spark, urls, url_host) == ["api.x.test", "h.example", None, None]
    df = spark.createDataFrame([("2026-01-05T10:59:59.999Z",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert str(df.select(hour_start("t").cast("string")).first()[0]).startswith("2026-01-05 10:00:00")
