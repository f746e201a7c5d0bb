"""Fetched CRM pages read from JSON files give the same ticket table as the
landed page table."""

import json
import os

from compare import differences
from conftest import data_dir
from deskmetrics.sources import crm
from deskmetrics.sources.tables import read_table


def test_json_pages_round_trip(spark, scratch):
    d = data_dir("sf0.001")
    landed = read_table(spark, d, "crm_ticket_pages")
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    for page in landed.collect():
        body = {"results": [r.asDict(recursive=True) for r in page.results],
                "paging": {"next": {"after": page.next_after}} if page.next_after else None}
        with open(os.path.join(folder, f"page-{page.page_no}.json"), "w", encoding="utf-8") as f:
            json.dump(body, f, indent=2, ensure_ascii=False)   # pretty-printed, one page per file
    pages = crm.ticket_pages_from_json(crm.read_json_pages(spark, folder, "tickets"))
    assert pages.count() == landed.count()
    t = lambda name: read_table(spark, d, name)
    from_json = crm.ticket_sync(pages, t("crm_stages"), t("crm_owners"), t("crm_assoc_batches"), t("crm_contacts"))
    from_table = crm.ticket_sync(landed, t("crm_stages"), t("crm_owners"), t("crm_assoc_batches"), t("crm_contacts"))
    assert differences(from_json.columns, [tuple(r) for r in from_json.collect()],
                       from_table.columns, [tuple(r) for r in from_table.collect()]) == []
