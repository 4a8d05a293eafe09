"""Bill lines from raw dump text, period scorecard, stock movement and repeated delivery."""

from __future__ import annotations

import json
import re
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from compare import assert_same, duck
from shelfwise.plans import  movement, scorecard
from shelfwise.plans.sql import reference_sql

# Invented dump records: other column order and case, quoted cells, and one fault per bad record.
RECORDS = [
    "Report", "", "From", "All", "",
    "Quantity,ALTERNATESTORECODE,StoreCode,BillDate,BillSeries,BillNumber,ProductCode,ProductName,Amount,unused",
    '2.0,HO,101.0,1/5/2023,SC,B1,7,"Big, ""new""\nbox",10.5,x',
    '2.0,HO,101.0,1/5/2023,SC,B1,7,"Big, ""new""\nbox",10.5,x',
    "1,3,103,31/02/2023,SC,B2,7,Box,10,", "1,3,103,1/5/2023,SC,B3,7,Box,#REF!,", "1.5,3,103,1/5/2023,SC,B4,7,Box,1,",
    "1,3,103,1/5/2023,SR,B5,,Box,1,", "-1,3,103,01/05/2023,SR,B6,8",
]


HEADERS = [
    "Report", "", '"two', 'lines"', "", "", "StoreName,AlternateStoreCode,StoreCode,BillDate,BillSeries,BillNumber,CustomerCode,New Customer Type,Amount",
    '"Old', 'Town",HO,101.0,1/5/2023,SC,B1,9,NEW,10.5', '"Old', 'Town",HO,101,1/5/2023,SC,B1,9,OLD,10.5', "X,1,101,1/5/2023,SR,B1,9,NEW,10.5",
    "X,1,101,1/5/2023,SC,B1,9,NEW,0", "X,1,101,1/5/2023,SC,B1,z,NEW,1", ",1,101,1/5/2023,SC,B1,9,NEW,1", "X,1,101,,SC,B1,9,NEW,1", "",
]


@pytest.mark.parametrize("folder", ["odd", "medium"])
@pytest.mark.parametrize("job", [scorecard.scorecard_period_totals, movement.stock_movement_report])
def test_reports_match_sql(spark, request, folder, job):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), reference_sql(job.__name__))
