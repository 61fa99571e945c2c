"""Synthetic source data for tests that load the data lake."""

import uuid
from dataclasses import replace
from farehouse.sources.table import Table
from tests.comparing import data_files

ZONES_CSV = "LocationID,Borough,Zone,service_zone\n1, North ,Quay/Locks,Inner\n2,South,Mill,Outer\n"
UPDATED_ZONES_CSV = ZONES_CSV.replace("North", "Renamed") + "3,East,Moor,Outer\n"
PAYMENTS_CSV = "payment_type_code,payment_type\n1,Card\n01,Again\nx,Odd\n"
