"""Values that only a lenient parser takes for JSON. All values are made up for the test."""

from pyspark.sql import functions as F

from mestolo.operators.cleaned import decode_cleaned
from mestolo.operators.messages import validate_raw

RECIPE = '{"Link":"l","Steps":"s","Nome":"n","Ingredienti":{"Sale":"1 g"}}'


def topic(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "offset long, value string")
    return rows.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
                       F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("timestamp"))


def test_raw_values(spark):
    cases = [(RECIPE, None), (f" {RECIPE}\n", None), (RECIPE + " junk", "not json"), (RECIPE + "{}", "not json"),
             (RECIPE.replace('"', "'"), "not json"), (RECIPE.replace('"1 g"', "NaN"), "not json"), ("[1]", "not an object"),
             *((RECIPE + more, "not json") for more in ("}", "} junk", ',"z":1', f',"r":{RECIPE}', f",{RECIPE}", "]}", "] junk", f',{{"_end":1}}]}}', "\u0000")),
             ("[1] junk", "not json"), ("[1],[2]", "not json"), ("1,2", "not json"), ("1] junk", "not json"), ('[{"a":1,"a":2}]', "not an object"), ("null", "not an object"), ("7", "not an object"), ("", "not json")]
    found = {r.offset: r.reason for r in validate_raw(topic(spark, [v for v, _ in cases])).collect()}
    assert [found[i] for i in range(len(cases))] == [reason for _, reason in cases]


def test_cleaned_values(spark):
    entry = '{"Nome":"Sale","Peso":"1 g","Note":""}'
    values = ['{"Link":"l","Nome":"n","Ingredienti":%s}' % i for i in (f"[{entry}]", '"Sale"', entry, '["Sale"]')]
    values += [values[0] + more for more in (" junk", "}", ',"z":1', f',"r":{values[0]}', f",{values[0]}", "]} junk")] + ["[1]", "null"]
    found = {r.offset: (r.is_object, r.Link, r.Ingredienti and len(r.Ingredienti)) for r in decode_cleaned(topic(spark, values)).collect()}
    assert [found[i] for i in range(len(values))] == [(True, "l", 1)] + [(True, "l", None)] * 3 + [(False, None, None)] * 8
