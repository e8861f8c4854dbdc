"""SQL scripts of INSERT statements and text deliveries, on small invented rows."""

from datetime import date, datetime
from decimal import Decimal

from aforo.sources.store import Store
from aforo.sources.text import load_sql_script, read_text

SCRIPT = r"""
-- Made up for the test.
CREATE TABLE people (person_id int);
INSERT INTO people VALUES
(1, 'Ana', 'O\'Neill', NULL, 'a@b.es'),
(2, '', 'NULL', 'two\nlines; (x), ''y''', 'back\\slash');
insert into `phones` (person_id, phone) values (1, '600000001'), (NULL, '6');
INSERT INTO venues VALUES (1, 'Sala', NULL, 'Lugo', 20, 12345678.90, NULL), (2, 'B', NULL, NULL, -5, 10.5, 'x');
INSERT INTO shows VALUES (1, 'S', 1, '2026-02-28', '25:00:00', 9.99, 1, NULL), (2, 'T', NULL, '2026-02-30', '9:05', 99999, NULL, 'd');
INSERT INTO attendance VALUES (1, 1, 1, 5, '2026-01-02 03:04:05.000006+00:00');
"""


def test_script_is_loaded_in_declared_types(spark, tmp_path):
    (tmp_path / "script.sql").write_text(SCRIPT)
    store = Store(spark, str(tmp_path / "store"))
    report = {r.table_name: tuple(r)[1:] for r in load_sql_script(spark, str(tmp_path / "script.sql"), store).collect()}
    tables = {name: sorted(map(tuple, df.collect()), key=str) for name, df in store.tables().items()}
    assert tables["people"] == [(1, "Ana", "O'Neill", None, "a@b.es"), (2, "", "NULL", "two\nlines; (x), 'y'", "back\\slash")]
    assert tables["phones"] == [("6", None), ("600000001", 1)]
    assert tables["venues"] == [(1, "Sala", None, "Lugo", 20, None, None), (2, "B", None, None, -5, Decimal("10.50"), "x")]
    assert tables["shows"] == [
        (1, "S", 1, date(2026, 2, 28), None, Decimal("9.99"), 1, None),
        (2, "T", None, None, 32700, None, None, "d"),
    ]
    assert tables["attendance"] == [(1, 1, 1, 5, datetime(2026, 1, 2, 3, 4, 5, 6))]
    assert {(t, c, v) for t, _, c, v in tables["unreadable"]} == {
        ("venues", "rent", "12345678.90"), ("shows", "start_time", "25:00:00"),
        ("shows", "show_date", "2026-02-30"), ("shows", "ticket_price", "99999"),
    }
    assert report["people"] == (2, 3 + 7 + 6 + 0 + 4 + 19 + 10, 0)
    assert report["shows"] == (2, 3, 3) and report["artists"] == (0, 0, 0)


def test_text_rows_name_what_cannot_be_read(spark):
    rows = spark.createDataFrame([("1", " 4 ", "five", None), ("x", "2.5", None, "99999999999")], "seq string, person_id string, show_id string, rating string")
    found = [(r.seq, r.person_id, r.show_id, r.rating, [tuple(u) for u in r.unreadable]) for r in read_text(rows, "attendance").collect()]
    assert found == [
        (1, 4, None, None, [("show_id", "five")]),
        (None, None, None, None, [("seq", "x"), ("person_id", "2.5"), ("rating", "99999999999")]),
    ]
