from tests import landing_reference as ref
from tickerlake.sources import landing as L


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/landed_files.parquet")


def _compare(spark, lines_df, block_lines=L.BLOCK_LINES):
    rows = [tuple(r) for r in lines_df.collect()]
    want = ref.parse(rows)
    got = L.parsed_records(lines_df, block_lines).collect()
    got_map = {(r.file_path, r.line_no): r for r in got}
    assert len(got) == len(want)
    for w in want:
        g = got_map[(w["file_path"], w["line_no"])]
        assert g.record == w["record"]
        assert g.batch_file == w["batch_file"]
        assert g.reason == w["reason"], (w, g)
        if w["reason"] != "unterminated_quote":
            assert list(g.fields) == w["fields"], (w, g)


def test_landed_files_match_sequential_reading(spark, sf001, odd):
    for folder in (sf001, odd):
        _compare(spark, _lines(spark, folder))


def test_small_blocks_give_same_records(spark, odd):
    # the block-wise running sum must not depend on the block size
    _compare(spark, _lines(spark, odd), block_lines=3)


def test_hand_made_file(spark):
    # made-up landed lines for the test: quoted comma, doubled quotes, newline in quotes,
    # CRLF, wrong widths and a quote that never closes
    path = "tickers_summary/tickers_summary 2024-01-02  21 00 00/part-00000.csv"
    lines = [
        "process_date,symbol,security,sec_filings,gics_sector,gics_sub_industry,headquarters_location,date_first_added,cik,founded\r",
        '0,A,"a, b",r,s,t,"x ""y"" w",2000-01-01,0000000001,1990\r',
        '1,B,"multi',
        'line",r,s,t,h,d,c,f',
        "2,C,too,short",
        "3,D,a,b,c,d,e,f,g,h,i",
        "",
        '4,E,"never closed,r,s,t,h,d,c,f',
        "5,F,a,b,c,d,e,f,g,h",
    ]
    df = spark.createDataFrame([(path, i + 1, s) for i, s in enumerate(lines)], "file_path string, line_no int, line string")
    # also with tiny blocks, so quoted records and the open quote cross block boundaries
    for block_lines in (L.BLOCK_LINES, 2, 3):
        _compare(spark, df, block_lines)
    got = {r.line_no: r for r in L.parsed_records(df).collect()}
    assert list(got[2].fields)[2] == "a, b" and list(got[2].fields)[6] == 'x "y" w'
    assert list(got[3].fields)[2] == "multi\nline" and got[3].reason is None
    assert got[5].reason == "too_few_fields" and got[6].reason == "too_many_fields"
    assert got[8].reason == "unterminated_quote" and 9 not in got


def test_landing_rejects_match_reference_sql(spark, sf001, odd):
    from tests.compare import assert_same, duckdb_query

    for folder in (sf001, odd):
        assert_same(L.landing_rejects(_lines(spark, folder)), duckdb_query(folder, L.LANDING_REJECTS_SQL))


def _price_records(spark, lines):
    path = "stock_prices/stock_prices 2024-01-02  21 00 00/part-00000.csv"
    numbered = [(path, i + 1, line) for i, line in enumerate(["header", *lines])]
    parsed = L.parsed_records(spark.createDataFrame(numbered, "file_path string, line_no int, line string"))
    return {r.line_no: r for r in parsed.collect()}


def test_empty_first_field_keeps_the_next(spark):
    # made-up price records with nine and ten fields
    found = _price_records(spark, [",1,2,3,4,5,6,A,t", ",2024-01-02,1,2,3,4,5,6,A,t", ",,,,,,,,"])
    assert found[2].reason is None and list(found[2].fields) == [None, "1", "2", "3", "4", "5", "6", "A", "t"]
    assert found[3].reason == "too_many_fields"
    assert found[4].reason is None and list(found[4].fields) == [None] * 9


def test_text_after_a_closing_quote_is_kept(spark):
    # made-up price records: text behind quotes, a quoted comma there, and an empty first field
    records = ['"ab"c,"a, b",3,4,5,6,7,A,t', '"a""b"c"d,e"f,2,3,4,5,6,7,A,t', ',""x,"",4,5,6,7,A,"t"']
    found = _price_records(spark, records)
    assert {no: (r.reason, list(r.fields)) for no, r in found.items()} == {
        no: (None if len(ref.split_fields(record)) == 9 else "too_many_fields", ref.split_fields(record))
        for no, record in enumerate(records, 2)
    }
    assert found[2].fields[:2] == ["abc", "a, b"]


def test_large_files_are_read_in_parts(spark, tmp_path):
    # made-up company records; some span lines, and one file is cut into parts of a few lines
    label = "tickers_summary 2024-01-02  21 00 00"
    quoted = '{0},S{0},"two\nlines, ""{0}""",,,,,,,'
    texts = {
        "part-0.csv": "h\r\n" + "".join((quoted if i % 7 == 3 else "{0},S{0},plain,,,,,,,\r").format(i) + "\n" for i in range(400)) + "\n",
        "part-1+é.csv": "h\n1,short",
    }
    folder = tmp_path / "tickers_summary" / label
    folder.mkdir(parents=True)
    for name, text in texts.items():
        (folder / name).write_text(text, encoding="utf-8", newline="")
    want = {
        (f"tickers_summary/{label}/{name}", i, line)
        for name, text in texts.items()
        for i, line in enumerate(text.removesuffix("\n").split("\n"), 1)
    }
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = L.read_landing_lines(spark, str(tmp_path))
        assert {tuple(r) for r in lines.collect()} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    _compare(spark, lines, block_lines=50)


def test_long_quoted_fields_and_stray_quotes_do_not_overflow(spark):
    # made-up records: a quoted field of 200,000 characters, then a quote that never closes before 1,000 lines
    long = 'x""' * 50_000 + "y" * 50_000
    found = _price_records(spark, [f'd,1,2,3,4,5,6,"{long}",t', 'd,"1,2,3,4,5,6,A,t', *["d,1,2,3,4,5,6,A,t"] * 1000])
    assert found[2].reason is None and found[2].fields[7] == long.replace('""', '"')
    assert found[3].reason == "unterminated_quote" and len(found) == 2
