"""Lines of CSV files that do not fit the schema keep their text. The deliveries are made up."""

from payguard.schemas import RAW_COLUMNS
from payguard.sources import landing

FINE = [
    '1,"PAYMENT",1.0E7,"C1",5.0,4.0,"M1",0.0,0.0,0,0',
    '1,"say ""a, b""",NaN,"C1",,,"",,,,',
    ",,,,,,,,,,",
]
BROKEN = {
    '2,"PAY,MENT",n/a,"C2\\",5.0,4.0,"M1",0.0,0.0,0,0': (2, "PAY,MENT", None, "C2\\", 5.0, 4.0, "M1", 0.0, 0.0, 0, 0),
    '3,"DEBIT",1.0,"C3",5.0,4.0,"M1",0.0,0.0,1': (3, "DEBIT", 1.0, "C3", 5.0, 4.0, "M1", 0.0, 0.0, 1, None),
    '4,"DEBIT",1.0,"C4",5.0,4.0,"M1",0.0,0.0,1,0,7': (4, "DEBIT", 1.0, "C4", 5.0, 4.0, "M1", 0.0, 0.0, 1, 0),
    f'x,"{"long " * 2000}é",,"C5",,y,"M1",0.0,0.0,1.5,0 ': (None, "long " * 2000 + "é", None, "C5", None, None, "M1", 0.0, 0.0, None, None),
    '6,"only"': (6, "only", *[None] * 9),
}


def test_malformed_lines_keep_their_text_and_what_fits(spark, scratch):
    with open(f"{scratch}/paysim_transactions_20240301.csv", "w") as file:
        file.write("\n".join([",".join(RAW_COLUMNS), *FINE, *BROKEN, '6,"only"']) + "\n")
    lines = landing.read_delivered_lines(spark, scratch)
    found = [(r[1], tuple(r)[2:]) for r in landing.malformed_lines(lines).collect()]
    assert found == [*BROKEN.items(), list(BROKEN.items())[-1]]
    fitting = lines.filter(f"{landing.CORRUPT_RECORD} IS NULL").select(*RAW_COLUMNS).collect()
    assert len(fitting) == len(FINE) and tuple(fitting[1])[1] == 'say "a, b"' and fitting[1].nameDest == ""
    assert tuple(fitting[2]) == (None,) * 11
    assert landing.malformed_lines(lines).count() == landing.malformed_lines(lines.drop("step")).count() == 6
