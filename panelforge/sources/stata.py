"""A distributed reader for Stata ``.dta`` files (formats 114, 115, 117, 118 and 119).

Stata records have a fixed width, so record ``i`` starts at ``data_offset + i * width``. The driver
reads each file's header once and cuts the records into row ranges; each range is one Spark input
partition, decoded on an executor with NumPy into Arrow batches. Numeric values at the top of each
storage type's range are Stata's missing codes (``.``, ``.a`` ... ``.z``) and become NULL. Value
labels are not applied: coded answers stay numeric.

Use::

    register(spark)
    df = spark.read.format("stata").option("path", "/data/deliveries/*.dta").load()

Options: ``path`` (file, folder or glob; any file system pyarrow can open), ``rows_per_split``
(records per input partition), ``columns`` (comma-separated subset, since the Python source API has no
pruning hook) and ``row_column`` (name of an extra BIGINT column with the record's position in its
file).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

DEFAULT_ROWS_PER_SPLIT = 1 << 20

# Storage type codes of formats 117-119 and of 114/115.
_NEW_TYPES = {65530: "byte", 65529: "int", 65528: "long", 65527: "float", 65526: "double", 32768: "strl"}
_OLD_TYPES = {251: "byte", 252: "int", 253: "long", 254: "float", 255: "double"}
_NUMPY = {"byte": "i1", "int": "i2", "long": "i4", "float": "f4", "double": "f8"}
# Largest non-missing value of each integer storage type; anything above is a missing code.
_INT_MAX = {"byte": 100, "int": 32740, "long": 2147483620}
# Floating types: values at or above these are missing codes.
_FLOAT_MISSING = {"float": 2.0**127, "double": 2.0**1023}
_SPARK = {
    "byte": T.IntegerType(), "int": T.IntegerType(), "long": T.IntegerType(),
    "float": T.DoubleType(), "double": T.DoubleType(), "str": T.StringType(), "strl": T.StringType(),
}


@dataclass
class Layout:
    path: str
    version: int
    order: str  # "<" or ">"
    nobs: int
    names: list[str]
    kinds: list[str]  # byte/int/long/float/double/str/strl
    widths: list[int]
    data_offset: int
    strls_offset: int = -1
    encoding: str = "utf-8"
    width: int = field(init=False)

    def __post_init__(self):
        self.width = sum(self.widths)


def file_system(path: str):
    """The pyarrow file system that holds ``path``, and the path on it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _read_range(path: str, offset: int, length: int) -> bytes:
    filesystem, p = file_system(path)
    with filesystem.open_input_file(p) as f:
        f.seek(offset)
        return f.read(length)


def list_files(path: str) -> list[str]:
    """Files matching ``path`` (a file, a folder of ``.dta`` files, or a glob), in name order."""
    import fnmatch
    import posixpath

    from pyarrow import fs

    filesystem, p = file_system(path)
    prefix = path[: len(path) - len(p)] if "://" in path else ""
    info = filesystem.get_file_info(p)
    if info.type == fs.FileType.File:
        return [path]
    if info.type == fs.FileType.Directory:
        sel = fs.FileSelector(p, recursive=False)
        return sorted(prefix + i.path for i in filesystem.get_file_info(sel) if i.path.endswith(".dta"))
    folder, pattern = posixpath.split(p)
    sel = fs.FileSelector(folder, recursive=False)
    return sorted(
        prefix + i.path for i in filesystem.get_file_info(sel)
        if i.type == fs.FileType.File and fnmatch.fnmatch(posixpath.basename(i.path), pattern)
    )


def _tag_value(buf: bytes, tag: bytes) -> tuple[int, int]:
    start = buf.index(b"<" + tag + b">") + len(tag) + 2
    end = buf.index(b"</" + tag + b">", start)
    return start, end


def read_layout(path: str) -> Layout:
    """Parse a file's header: record layout, type codes, data offset."""
    head = _read_range(path, 0, 4096)
    if head.startswith(b"<stata_dta>"):
        return _layout_new(path, head)
    return _layout_old(path, head)


def _layout_new(path: str, head: bytes) -> Layout:
    s, e = _tag_value(head, b"release")
    version = int(head[s:e])
    s, e = _tag_value(head, b"byteorder")
    order = "<" if head[s:e] == b"LSF" else ">"
    s, _ = _tag_value(head, b"K")
    nvar = struct.unpack(order + ("I" if version >= 119 else "H"), head[s : s + (4 if version >= 119 else 2)])[0]
    s, _ = _tag_value(head, b"N")
    nobs = struct.unpack(order + ("Q" if version >= 118 else "I"), head[s : s + (8 if version >= 118 else 4)])[0]
    s, _ = _tag_value(head, b"map")
    offsets = struct.unpack(order + "14Q", head[s : s + 112])
    types_at, names_at, data_at, strls_at = offsets[2], offsets[3], offsets[9], offsets[10]
    name_len = 129 if version >= 118 else 33
    types_raw = _read_range(path, types_at + len(b"<variable_types>"), 2 * nvar)
    codes = struct.unpack(order + f"{nvar}H", types_raw)
    names_raw = _read_range(path, names_at + len(b"<varnames>"), name_len * nvar)
    encoding = "utf-8" if version >= 118 else "latin-1"
    names = [names_raw[i * name_len : (i + 1) * name_len].split(b"\0")[0].decode(encoding) for i in range(nvar)]
    kinds, widths = [], []
    for c in codes:
        if c in _NEW_TYPES:
            k = _NEW_TYPES[c]
            kinds.append(k)
            widths.append(8 if k == "strl" else np.dtype(_NUMPY[k]).itemsize)
        elif 1 <= c <= 2045:
            kinds.append("str")
            widths.append(c)
        else:
            raise ValueError(f"unknown Stata type code {c} in {path}")
    return Layout(path, version, order, nobs, names, kinds, widths, data_at + len(b"<data>"), strls_at, encoding)


def _layout_old(path: str, head: bytes) -> Layout:
    version = head[0]
    if version not in (114, 115):
        raise ValueError(f"unsupported Stata format {version} in {path}")
    order = ">" if head[1] == 1 else "<"
    nvar, nobs = struct.unpack(order + "HI", head[4:10])
    pos = 109
    need = pos + nvar * (1 + 33 + 49 + 33 + 81) + 2 * (nvar + 1)
    buf = _read_range(path, 0, need + 65536)
    codes = list(buf[pos : pos + nvar])
    pos += nvar
    names = [buf[pos + i * 33 : pos + (i + 1) * 33].split(b"\0")[0].decode("latin-1") for i in range(nvar)]
    pos += 33 * nvar + 2 * (nvar + 1) + 49 * nvar + 33 * nvar + 81 * nvar
    # Expansion fields: (type byte, int32 length, payload) until a zero type with zero length.
    while True:
        if pos + 5 > len(buf):
            buf += _read_range(path, len(buf), 1 << 20)
        kind = buf[pos]
        (length,) = struct.unpack(order + "i", buf[pos + 1 : pos + 5])
        pos += 5
        if kind == 0 and length == 0:
            break
        pos += length
    kinds, widths = [], []
    for c in codes:
        if c in _OLD_TYPES:
            kinds.append(_OLD_TYPES[c])
            widths.append(np.dtype(_NUMPY[_OLD_TYPES[c]]).itemsize)
        elif 1 <= c <= 244:
            kinds.append("str")
            widths.append(c)
        else:
            raise ValueError(f"unknown Stata type code {c} in {path}")
    return Layout(path, version, order, nobs, names, kinds, widths, pos, -1, "latin-1")


def spark_schema(layout: Layout, columns: list[str] | None = None, row_column: str | None = None) -> T.StructType:
    fields = [
        T.StructField(n, _SPARK[k], True)
        for n, k in zip(layout.names, layout.kinds)
        if columns is None or n in columns
    ]
    if row_column:
        fields.append(T.StructField(row_column, T.LongType(), False))
    return T.StructType(fields)


def common_schema(schemas: list[T.StructType]) -> T.StructType:
    """One schema for files that order or store their columns differently.

    Columns are matched by name, in the order of their first appearance; whole numbers widen to doubles
    where another file stores doubles. Text in one file and numbers in another is an error.
    """
    kinds: dict[str, T.DataType] = {}
    for field in (f for schema in schemas for f in schema.fields):
        known = kinds.setdefault(field.name, field.dataType)
        if known != field.dataType:
            if T.StringType() in (known, field.dataType):
                raise ValueError(f"column {field.name} is text in one file and a number in another")
            kinds[field.name] = T.DoubleType()
    return T.StructType([T.StructField(name, kind, True) for name, kind in kinds.items()])


def fit_to(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """The batch with the columns of ``schema``, by name; a column that its file lacks is NULL."""
    have = set(batch.schema.names)
    columns = [batch.column(f.name).cast(f.type) if f.name in have else pa.nulls(len(batch), f.type) for f in schema]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _strls(layout: Layout) -> dict[tuple[int, int], str]:
    """The (v, o) -> text map of a file's long-string section."""
    if layout.strls_offset < 0:
        return {}
    out = {}
    pos = layout.strls_offset + len(b"<strls>")
    while True:
        head = _read_range(layout.path, pos, 3)
        if head != b"GSO":
            break
        fmt = layout.order + ("IQBI" if layout.version >= 118 else "IIBI")
        hsize = struct.calcsize(fmt)
        v, o, t, n = struct.unpack(fmt, _read_range(layout.path, pos + 3, hsize))
        payload = _read_range(layout.path, pos + 3 + hsize, n)
        text = payload[:-1] if t == 130 and payload.endswith(b"\0") else payload
        out[(v, o)] = text.decode(layout.encoding, errors="replace")
        pos += 3 + hsize + n
    return out


def decode_rows(layout: Layout, start: int, stop: int, columns: list[str] | None, row_column: str | None) -> pa.RecordBatch:
    """Decode records ``start..stop-1`` of a file into an Arrow batch (missing codes as NULL)."""
    n = stop - start
    raw = _read_range(layout.path, layout.data_offset + start * layout.width, n * layout.width)
    fields = []
    for i, (name, kind, width) in enumerate(zip(layout.names, layout.kinds, layout.widths)):
        if kind == "str":
            fields.append((f"f{i}", f"S{width}"))
        elif kind == "strl":
            fields.append((f"f{i}", "V8"))
        else:
            fields.append((f"f{i}", layout.order + _NUMPY[kind]))
    rec = np.frombuffer(raw, dtype=np.dtype(fields), count=n)
    arrays, names = [], []
    strl_map = None
    for i, (name, kind) in enumerate(zip(layout.names, layout.kinds)):
        if columns is not None and name not in columns:
            continue
        col = rec[f"f{i}"]
        if kind in _INT_MAX:
            values = col.astype(np.int32)
            arrays.append(pa.array(values, type=pa.int32(), mask=values > _INT_MAX[kind]))
        elif kind in _FLOAT_MISSING:
            values = col.astype(np.float64)
            arrays.append(pa.array(values, type=pa.float64(), mask=np.isnan(values) | (values >= _FLOAT_MISSING[kind])))
        elif kind == "str":
            arrays.append(pa.array([v.split(b"\0")[0].decode(layout.encoding, errors="replace") for v in col], type=pa.string()))
        else:
            if strl_map is None:
                strl_map = _strls(layout)
            if layout.version >= 118:
                # One 8-byte integer in file byte order: v in the low 2 (118) or 3 (119) bytes.
                both = np.frombuffer(col.tobytes(), dtype=layout.order + "u8")
                v_bits = 16 if layout.version == 118 else 24
                vs = both & np.uint64((1 << v_bits) - 1)
                os_ = both >> np.uint64(v_bits)
                keys = list(zip(vs.tolist(), os_.tolist()))
            else:
                refs = np.frombuffer(col.tobytes(), dtype=np.dtype([("v", layout.order + "u4"), ("o", layout.order + "u4")]))
                keys = list(zip(refs["v"].tolist(), refs["o"].tolist()))
            arrays.append(pa.array([strl_map.get(k) if k != (0, 0) else "" for k in keys], type=pa.string()))
        names.append(name)
    if row_column:
        arrays.append(pa.array(np.arange(start, stop, dtype=np.int64)))
        names.append(row_column)
    return pa.RecordBatch.from_arrays(arrays, names=names)


@dataclass
class StataSplit(InputPartition):
    layout: Layout
    start: int
    stop: int


class StataReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.options = options
        self.schema = schema
        self.columns = _columns_option(options)
        self.row_column = options.get("row_column") or None

    def partitions(self):
        step = int(self.options.get("rows_per_split", DEFAULT_ROWS_PER_SPLIT))
        splits = []
        for path in list_files(self.options["path"]):
            layout = read_layout(path)
            for start in range(0, layout.nobs, step):
                splits.append(StataSplit(layout, start, min(start + step, layout.nobs)))
        return splits or [StataSplit(None, 0, 0)]

    def read(self, partition: StataSplit):
        if partition.layout is None or partition.stop <= partition.start:
            return
        step = 65536
        kinds = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.DoubleType(): pa.float64(), T.StringType(): pa.string()}
        schema = pa.schema([(f.name, kinds[f.dataType]) for f in self.schema.fields])
        for lo in range(partition.start, partition.stop, step):
            batch = decode_rows(partition.layout, lo, min(lo + step, partition.stop), self.columns, self.row_column)
            yield fit_to(batch, schema)


def _columns_option(options: dict) -> list[str] | None:
    cols = options.get("columns")
    return [c.strip() for c in cols.split(",") if c.strip()] if cols else None


class StataDataSource(DataSource):
    """``spark.read.format("stata")``: see the module docstring for options."""

    @classmethod
    def name(cls) -> str:
        return "stata"

    def schema(self):
        files = list_files(self.options["path"])
        if not files:
            raise FileNotFoundError(f"no Stata files at {self.options['path']}")
        columns, row_column = _columns_option(self.options), self.options.get("row_column") or None
        return common_schema([spark_schema(read_layout(file), columns, row_column) for file in files])

    def reader(self, schema: T.StructType) -> StataReader:
        return StataReader(self.options, schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(StataDataSource)


def read_stata(spark: SparkSession, path: str, columns: list[str] | None = None,
               rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, row_column: str | None = None):
    """Read Stata files at ``path`` as a DataFrame split into row ranges of ``rows_per_split``."""
    register(spark)
    reader = spark.read.format("stata").option("path", path).option("rows_per_split", str(rows_per_split))
    if columns:
        reader = reader.option("columns", ",".join(columns))
    if row_column:
        reader = reader.option("row_column", row_column)
    return reader.load()
