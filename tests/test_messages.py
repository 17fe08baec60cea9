"""Decoding and validating raw recipe messages."""


from mestolo.operators import messages as M
from mestolo.schemas import MESSAGE


def _messages(spark, values):
    rows = [(b"recipe", None if v is None else v.encode("utf-8"), "Recipes", 0, i, None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


GOOD = '{"Link":"l","Ingredienti":{"Sale":"q.b."},"Steps":"s","Nome":"n"}'


def test_rejection_reasons(spark):
    # Made-up raw messages, one per kind of defect.
    values = [
        GOOD,
        None,
        '{"Link":"l","Ingredienti":{"Sale":"q.b."},"Steps":"s"',
        '[1, 2]',
        'null',
        '{"Ingredienti":{"Sale":"q.b."},"Steps":"s","Nome":"n"}',
        '{"Link":"l","Ingredienti":{"Sale":"q.b."},"Nome":"n"}',
        '{"Link":"l","Ingredienti":{"Sale":"q.b."},"Steps":"s","Nome":null}',
        '{"Link":"l","Ingredienti":["Sale"],"Steps":"s","Nome":"n"}',
        '{"Link":"l","Ingredienti":{"Sale":null},"Steps":"s","Nome":"n"}',
        '{"Link":"l","Ingredienti":{"Sale":true},"Steps":"s","Nome":"n"}',
        '{"Link":1,"Ingredienti":{},"Steps":"s","Nome":"n"}',
        '{"Link":"l","Ingredienti":{"Sale":2,"Sale":"3g"},"Steps":"a\\ud800b","Nome":"n","x":1}',
    ]
    got = {r["offset"]: r["reason"] for r in M.validate_raw(_messages(spark, values)).collect()}
    assert got == {0: None, 1: "null value", 2: "not json", 3: "not an object", 4: "not an object",
                   5: "missing Link", 6: "missing Steps", 7: "missing Nome",
                   8: "Ingredienti not an object", 9: "null quantity", 10: "bad quantity",
                   11: "missing Link", 12: None}


def test_invalid_utf8_is_not_json(spark):
    rows = [(b"recipe", b'{"Link":"\xff"}', "Recipes", 0, 0, None)]
    got = M.validate_raw(spark.createDataFrame(rows, MESSAGE)).collect()
    assert got[0]["reason"] == "not json"


def test_entries_keep_order_repeats_and_number_text(spark):
    values = ['{"Link":"l","Ingredienti":{"B":"1","A":2,"B":"3"},"Steps":"a\\ud800b\\ud83d\\ude42","Nome":"n"}']
    d = M.decode_raw(_messages(spark, values)).first()
    assert [(e["name"], e["qty"]) for e in d["entries"]] == [("B", "1"), ("A", "2"), ("B", "3")]
    assert d["Steps"] == "ab\U0001F642"


def test_copies_count_once(spark):
    df = _messages(spark, [GOOD, GOOD]).union(_messages(spark, [GOOD]))
    assert M.validate_raw(df).count() == 2
