"""Build small inputs. All meters, readings, contracts and damaged files here are made up for the tests."""

import io
import tarfile
import zlib
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterloom import schemas

MONDAY = datetime(2021, 6, 7)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def hour(offset, start=MONDAY):
    return start + timedelta(hours=offset)


def make_arrow_table(dataset, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in dataset.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, dataset, rows):
    ddl = dataset if isinstance(dataset, str) else dataset.ddl
    return spark.createDataFrame(make_arrow_table(schemas.Dataset(ddl), rows), ddl)


def write_rows(path, dataset, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(dataset, rows), path)
    return str(path)


def write_files(folder, contents):
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def write_corrupt_checksums(path, at_byte=0):
    """Write a ``.crc`` sidecar for Hadoop's local file system that fails verification at the given byte."""
    data = bytearray(path.read_bytes())
    data[at_byte] ^= 1
    checksums = b"".join(
        zlib.crc32(data[start : start + 512]).to_bytes(4)
        for start in range(0, len(data), 512)
    )
    path.with_name(f".{path.name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + checksums
    )


def make_exchange_line(
    file_type, meter="M1", time="2021/01/15 10:00", flag=0, used=250, fed_back=0, dcm=1
):
    """Build a line in the layout of ``file_type``, adding seconds to ``time`` if they are required and missing."""
    if file_type == "P5D":
        return f"{meter};{time};{flag};{used};{fed_back};"
    if file_type.endswith("5D"):
        return f"{meter};{time};{flag};{used};{fed_back};;;;;{dcm};"
    time = time if time.count(":") > 1 else f"{time}:00"
    if file_type == "F1":
        return f"{meter};x;{time};{flag};{used};{fed_back};;;;;;;{dcm};"
    return f"{meter};x;{time};{flag};{used};x;{fed_back};;;;;;;;;;;;;;{dcm};"


def make_exchange_rows(files):
    """Build exchange table rows from each file's lines. Files arrive one day apart, in the order given."""
    return [
        (name, line_no, hour(24 * day), line)
        for day, (name, lines) in enumerate(files.items())
        for line_no, line in enumerate(lines, start=1)
    ]


def make_contract(
    meter,
    start="2019-03-15",
    end="2023-06-01",
    cnae="9820",
    postal="01001",
    power="3.45",
    tariff="2.0TD",
):
    return (
        meter,
        start,
        end,
        cnae,
        postal,
        power,
        "NA",
        "NA",
        "NA",
        "NA",
        "NA",
        tariff,
    )


def make_tar_bytes(members, tar_format=tarfile.PAX_FORMAT):
    """Build a tar from ``(name, content)`` pairs, where content is file text or a member type such as ``DIRTYPE``."""
    buffer = io.BytesIO()
    with tarfile.open(
        fileobj=buffer, mode="w", format=tar_format, encoding="utf-8"
    ) as tar:
        for name, content in members:
            member, data = tarfile.TarInfo(name), b""
            if isinstance(content, str):
                data = content.encode()
            else:
                member.type, member.linkname = content, "elsewhere"
            member.size = len(data)
            tar.addfile(member, io.BytesIO(data))
    return buffer.getvalue()


def compress_zstd(data):
    return pa.compress(data, "zstd", asbytes=True)
