"""Builders of small capture archives for tests. All bodies and values are made up."""

import json

CATALOG_SCHEMA = ("feed_pos bigint, sourceTableName string, targetSourceImageTable string, "
                  "isBusinessDateUpdatePossible boolean, schema array<struct<columnName:string,isBusinessDate:boolean>>")


def change(table, op, data=None, before="absent", seq="00000000000000000000000000000000001", ts="2024-01-01T10:00:00.000",
           tx="tx-1"):
    data = dict(data or {})
    data = {"schema_table": table, **data}
    msg = {"data": data, "headers": {"operation": op, "changeSequence": seq, "timestamp": ts,
                                     "streamPosition": "pos", "transactionId": tx}}
    if before != "absent":
        msg["beforeData"] = before
    return json.dumps({"magic": "cdcMSG", "type": "DT", "message": msg})


def capture_rows(bodies, hour="2024/01/01/10", partition=0, start=1):
    rows = []
    for i, b in enumerate(bodies):
        raw = None if b is None else (b if isinstance(b, bytes) else b.encode("utf-8"))
        rows.append((f"{partition}/{hour}/00/00.avro", start + i, str((start + i) * 100), "1/1/2024 10:00:01 AM", raw))
    return rows


def capture_df(spark, rows):
    return spark.createDataFrame(rows, "capture_file string, SequenceNumber bigint, Offset string, "
                                       "EnqueuedTimeUtc string, Body binary")


def catalog_df(spark, feeds):
    rows = []
    for pos, (src, target, flag, cols) in enumerate(feeds):
        rows.append((pos, src, target, flag, [{"columnName": c, "isBusinessDate": bd} for c, bd in cols]))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
