"""Portal export files with line breaks inside values, short records and missing headers. All rows are made up."""

from decimal import Decimal

from tallyspark.plans.portal import load_portal_files
from tallyspark.sources.portal import PORTAL_HEADERS

HEADER = ",".join(PORTAL_HEADERS)


def test_odd_files(spark, tmp_path):
    files = {"95001": f'{HEADER}\n"007","A ""B"" C"," Condo ","1 Main St\r\n\nUnit 2",Aptos,00501,"500000",3\nshort,"two\nlines"\n',
             "95002": "1,2,3,4,5,6,7,8\n", "95003": f"{HEADER}\n", "95004": f'{HEADER}\n1,s,t,"",é漢😀,95004,none,many\n1,s,t,"",é漢😀,95004,none,many'}
    for name, text in files.items():
        (tmp_path / "in" / "region_type=zip" / f"region_name={name}").mkdir(parents=True)
        (tmp_path / "in" / "region_type=zip" / f"region_name={name}" / "export.csv").write_bytes(text.encode())
    rows = [tuple(r) for r in load_portal_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", "r").collect()]
    plain = ("zip", "95004", "1", "s", "t", None, "é漢😀", "95004", None, None, False, None)
    assert sorted(rows, key=repr) == sorted([
        ("zip", "95001", "007", 'A "B" C', " Condo ", "1 Main St\r\n\nUnit 2", "Aptos", "00501", Decimal("500000.00"), 3, False, None),
        ("zip", "95001", *[None] * 8, True, 'short,"two\nlines"'), plain, plain], key=repr)
    unknown = spark.read.parquet(f"{tmp_path}/out/unknown_files").collect()
    assert [("region_name=95002" in r.file, r.records) for r in unknown] == [(True, 1)]
    assert [r.record for r in spark.read.parquet(f"{tmp_path}/out/malformed").collect()] == ['short,"two\nlines"']
