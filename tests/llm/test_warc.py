import base64
import hashlib
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from meterloom.llm.warc import DICTIONARY_FRAME_MAGIC, read_warc, write_warc
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns


def make_pages_df(spark, data):
    return with_conflicting_columns(
        spark.createDataFrame(data, "page_id bigint, url string, html string")
    )


def make_site_pages(n_pages):
    html_template = f"<html><head><title>{random_text(0, 60)}</title></head><body>{{}}</body></html>"
    return [
        (i, f"http://a.example/{i}", html_template.format(random_text(i + 1, 20)))
        for i in range(n_pages)
    ]


def test_payloads_round_trip_unchanged(spark, tmp_path):
    # The last two payloads deliberately mimic WARC record framing.
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "\r\n",
    ]
    write_warc(
        make_pages_df(
            spark, [(i, "http://a.example/", text) for i, text in enumerate(texts)]
        ),
        str(tmp_path / "ä b"),
    )
    assert rows(
        read_warc(spark, str(tmp_path / "ä b")),
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
    ) == [
        (
            i,
            payload,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for i, payload in enumerate(map(str.encode, texts))
    ]


def test_duplicate_payloads_become_revisit_records_referencing_highest_page_id(
    spark, tmp_path
):
    # The URL of page 2 simulates a header injection attempt.
    data = [
        (1, None, None),
        (2, "x:\r\nWARC-Type: é", ""),
        (None, "x:a", "same"),
        (4, "x:b", "same"),
    ]
    write_warc(make_pages_df(spark, [*data, data[-1]]), str(tmp_path / "all"))
    records_df = read_warc(spark, str(tmp_path / "all"))
    assert rows(
        records_df,
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload",
    ) == [
        (None, "x:a", "revisit", 4, 4, None),
        (1, "about:blank", "revisit", 2, 0, None),
        (2, "x:%0D%0AWARC-Type:%20%C3%A9", "response", None, 0, b""),
        (4, "x:b", "response", None, 4, b"same"),
        (4, "x:b", "response", None, 4, b"same"),
    ]
    references = rows(
        records_df.filter("record_type = 'revisit'"), "refers_to", "refers_to_record"
    )
    assert set(references) <= set(rows(records_df, "page_id", "record_id"))

    index_df = write_warc(
        make_pages_df(spark, data), str(tmp_path / "large"), min_revisit_bytes=4
    )
    assert rows(index_df.filter("record_type = 'revisit'"), "page_id") == [(None,)]


def test_records_decompress_independently_with_leading_dictionary(spark, tmp_path):
    data = make_site_pages(300)
    index = rows(
        write_warc(make_pages_df(spark, data).coalesce(1), str(tmp_path)),
        "page_id",
        "offset",
        "length",
    )
    archive = (tmp_path / "part-00000.warc.zst").read_bytes()
    magic, dict_size = struct.unpack("<II", archive[:8])
    assert (magic, index[0][1]) == (DICTIONARY_FRAME_MAGIC, 8 + dict_size)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + dict_size])
    )

    size_without_dict = 0
    for page_id, offset, length in index:
        frame = archive[offset : offset + length]
        frame_params = zstandard.get_frame_parameters(frame)
        assert (
            frame_params.has_checksum
            and frame_params.dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"{data[page_id][2]}\r\n\r\n".encode()
        )
        size_without_dict += len(zstandard.compress(record))
    assert len(archive) < size_without_dict / 2


def test_rejects_truncated_archive_and_non_empty_output_directory(spark, tmp_path):
    write_warc(make_pages_df(spark, make_site_pages(30)).coalesce(1), str(tmp_path))
    archive_path = tmp_path / "part-00000.warc.zst"
    archive_path.write_bytes(archive_path.read_bytes()[:-20])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, make_site_pages(1)), str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
