"""Test detection of spelling variants and duplicate export files."""

import unicodedata

from starmart.plans.export_audit import find_duplicate_files
from starmart.plans.master_data import spelling_variants
from starmart.tables import ERP_FILES, ERP_RECORDS
from tests.samples import HEADER, create_df, create_sale_lines_df, make_sale, utc


def test_variants_map_to_most_common_spelling(spark):
    variants = ["CAFÉ FORTE", "Cafe\u0301 Forte", "Cafe Forte", "\tCafé\u00a0 Forte"]
    names = ["Café Forte"] * 2 + variants + ["Café Fraco", "CaféForte"]
    sales = [make_sale(produto=name) for name in names] + [
        make_sale(marca="café forte")
    ]
    sales += [make_sale(cliente="SILVA, ANA"), make_sale(cliente=None)]

    report_df = spelling_variants(create_sale_lines_df(spark, sales))
    assert dict(report_df.dtypes)["spelling"] == "string"
    assert set(report_df.collect()) == {
        ("nome_completo", "ANA SILVA", "Ana Silva", 1, 10),
        *(("produto", variant, "Café Forte", 1, 10) for variant in variants),
    }


def test_nfc_and_nfd_forms_match_across_scripts(spark):
    names = ["Café", "Nguyễn", "Ελλάδα", "Чайник", "ガラス"]
    variants = [unicodedata.normalize("NFD", name) for name in names]
    sales = [make_sale(produto=name) for name in names * 2 + variants]
    report_df = spelling_variants(create_sale_lines_df(spark, sales)).select(
        "spelling", "usual_spelling"
    )
    assert set(report_df.collect()) == set(zip(variants, names))


def test_duplicate_files_map_to_earliest_arrival(spark):
    contents = {
        1: (HEADER, ["b", "", "a"]),
        2: (HEADER, ["a", "b"]),
        3: (HEADER, ["a", "b"]),
        4: (HEADER, ["a", "b", "b"]),
        5: ("Produto", ["a", "b"]),
        6: (HEADER, []),
        7: (HEADER, []),
    }
    files = [
        {
            "file_id": n,
            "file_name": f"{n}.csv",
            "arrived_at": utc(2025, 1, 9 - n),
            "header_text": header,
        }
        for n, (header, _) in contents.items()
    ]
    records = [
        {"file_id": n, "line_no": line_no, "record_text": text}
        for n, (_, lines) in contents.items()
        for line_no, text in enumerate(lines, start=2)
    ]
    report_df = find_duplicate_files(
        create_df(spark, ERP_FILES, files), create_df(spark, ERP_RECORDS, records)
    )
    assert sorted(report_df.collect()) == [(1, "1.csv", 3, 2), (2, "2.csv", 3, 2)]
