"""Landed pages of several pages a request: the latest complete request counts.  All payloads are made up for the test."""

import json

from furrow.sources import feeds


def grid(total, *rows, code="INFO-000"):
    return json.dumps({feeds.CONTRACT_GRID: {"totalCnt": total, "result": {"code": code}, "row": rows[0] if len(rows) == 1 else rows}})


def row(item, month="202401"):
    return {"CRTR_YM": month, "ITEM_NM": item, "GROW_CTRT_QTY": " 5 ", "REG_DT": "20240125"}


def test_latest_complete_request_counts(spark):
    pages = [
        (1, "A", 1, 1, grid(3, row("old"), row("old"))), (1, "A", 101, 2, grid(3, row("old"))),
        (2, "A", 1, 3, grid(3, row("new"), row("new", "202413"))), (2, "A", 101, 4, grid(0, code="ERROR-500")),
        (2, "A", 101, 5, grid(3, row("new"))),
        (3, "A", 1, 9, grid(3, row("part"), row("part"))), (4, "B", 1, 1, "<html>error</html>"),
    ]
    table = spark.createDataFrame([(i, p, "202401", s, t, x) for i, p, s, t, x in pages],
                                  "request_id long, province string, base_ym string, start_row long, fetched_at long, payload string")
    requests = feeds.contract_requests(table)
    found = feeds.contract_ingest(feeds.current_pages(requests)).collect()
    assert [(r["item"], r.kg_contracted, str(r.registered_on)) for r in found] == [("new", 5.0, "2024-01-25")] * 3
    assert sorted(str(r.month) for r in found) == ["2024-01-01", "2024-01-01", "None"]
    missing = feeds.incomplete_requests(requests).collect()
    assert sorted((r.request_id, r.declared, r.received) for r in missing) == [(3, 3, 2), (4, None, 0)]


def test_shipment_pages(spark, sf_mid):
    requests = feeds.shipment_requests(spark.read.parquet(f"{sf_mid}/shipment_pages.parquet"))
    current = requests.where("current").collect()
    assert current and feeds.shipment_ingest(requests).count() == sum(r.declared for r in current)


def test_pages_of_a_request_may_name_different_days(spark):
    def page(total, *days):
        return json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"totalCount": total, "items": {"item": [{"spmt_ymd": d} for d in days]}}}})

    table = spark.createDataFrame([(4, "20240105", "m", 1, 1, page(3, "20240105", "20240105")), (4, "20240106", "m", 2, 2, page(3, "20240106"))],
                                  "request_id long, ship_ymd string, market_code string, page_no long, fetched_at long, payload string")
    requests = feeds.shipment_requests(table)
    assert [(r.request_id, r.ship_ymd, r.declared, r.received, r.current) for r in requests.collect()] == [(4, "20240105", 3, 3, True)]
    assert feeds.shipment_ingest(requests).count() == 3
