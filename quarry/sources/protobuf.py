"""Binary message encoding and decoding on the executors.

Message types are built at run time from (name, field number, type) lists,
so a reader can decode with a narrower type that declares only some field
numbers – fields it does not know are skipped, as the wire format intends.
The work runs in Arrow-batched pandas UDFs; no row passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_SPARK_TYPES = {"int32": T.IntegerType(), "int64": T.LongType(), "string": T.StringType(),
                "double": T.DoubleType(), "bool": T.BooleanType(), "bytes": T.BinaryType()}
_CLASSES: dict = {}
_PY_CASTS = {"int32": int, "int64": int, "double": float, "bool": bool}


def message_class(fields: Sequence[tuple[str, int, str]], name: str):
    """A protobuf message class with optional fields ``(name, number, type)``."""
    key = (name, tuple(fields))
    if key in _CLASSES:
        return _CLASSES[key]
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    fd = descriptor_pb2.FieldDescriptorProto
    kinds = {"int32": fd.TYPE_INT32, "int64": fd.TYPE_INT64, "string": fd.TYPE_STRING,
             "double": fd.TYPE_DOUBLE, "bool": fd.TYPE_BOOL, "bytes": fd.TYPE_BYTES}
    proto = descriptor_pb2.FileDescriptorProto(name=f"{name}.proto", package="quarry", syntax="proto2")
    msg = proto.message_type.add(name=name)
    for fname, number, ftype in fields:
        msg.field.add(name=fname, number=number, label=fd.LABEL_OPTIONAL, type=kinds[ftype])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(proto)
    cls = message_factory.GetMessageClass(pool.FindMessageTypeByName(f"quarry.{name}"))
    _CLASSES[key] = cls
    return cls


def message_schema(fields: Sequence[tuple[str, int, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, _, t in fields])


def encode_messages(df: DataFrame, fields: Sequence[tuple[str, int, str]], name: str,
                    out_col: str = "message") -> DataFrame:
    """Encode the named columns of each row as one binary message; nulls are omitted."""
    fields = list(fields)

    @pandas_udf(T.BinaryType())
    def encode(batch: pd.DataFrame) -> pd.Series:
        cls = message_class(fields, name)
        out = []
        for row in batch.itertuples(index=False):
            m = cls()
            for (fname, _, ftype), value in zip(fields, row):
                if value is None or (not isinstance(value, (str, bytes)) and pd.isna(value)):
                    continue
                setattr(m, fname, _PY_CASTS.get(ftype, lambda v: v)(value))
            out.append(m.SerializeToString())
        return pd.Series(out)

    return df.select(encode(F.struct(*[F.col(f[0]) for f in fields])).alias(out_col))


def decode_messages(df: DataFrame, fields: Sequence[tuple[str, int, str]], name: str,
                    in_col: str = "message") -> DataFrame:
    """Decode a binary message column with the given (possibly narrower) message type."""
    fields = list(fields)
    schema = message_schema(fields)

    @pandas_udf(schema)
    def decode(messages: pd.Series) -> pd.DataFrame:
        cls = message_class(fields, name)
        rows = []
        for raw in messages:
            m = cls()
            m.ParseFromString(bytes(raw))
            rows.append({f: (getattr(m, f) if m.HasField(f) else None) for f, _, _ in fields})
        return pd.DataFrame(rows, columns=[f for f, _, _ in fields])

    decoded = df.select(decode(F.col(in_col)).alias("_m"))
    return decoded.select("_m.*")


def protobuf_roundtrip(df: DataFrame, fields: Sequence[tuple[str, int, str]], name: str) -> DataFrame:
    """Encode rows as messages and decode them with the same type: the rows come back unchanged."""
    return decode_messages(encode_messages(df, fields, name), fields, name)
