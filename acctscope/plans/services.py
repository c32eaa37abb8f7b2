"""The eleven services and the tests that say an account row used one.

"Used service S" has several meanings in the published reports, and they do
not agree for every service, so each service states them all:

* ``counted``: the field whose presence adds one to ``total_services``;
* ``headline``: the test behind the service's own user count;
* ``use``: the test when the service is the base or the other side of an
  overlap (equal to ``headline`` except for venue hire, where any status
  counts while the headline counts confirmed bookings only);
* ``field``: the field that must be NULL for "used nothing else".

Tests are built from column names when called, so this module needs no
running Spark session to import.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ServiceSpec:
    code: str
    label: str
    counted: str
    field: str
    headline_value: str | None = None  # field must equal this text for the headline
    use_value: str | None = None  # field must equal this text when the service is used

    def headline(self) -> Column:
        c = F.col(self.field)
        return c.isNotNull() if self.headline_value is None else c == self.headline_value

    def use(self) -> Column:
        c = F.col(self.field)
        return c.isNotNull() if self.use_value is None else c == self.use_value

    def absent(self) -> Column:
        return F.col(self.field).isNull()


# Registry, in report order. Labels are the display names of the services.
SERVICES: tuple[ServiceSpec, ...] = (
    ServiceSpec("rates", "Rates portal", "rates_created_date", "rates_permission"),
    ServiceSpec("dogs", "Dog registration", "dogs_created_date", "dogs_update_type", "New", "New"),
    ServiceSpec("venue", "Venue hire", "venue_booking_status", "venue_booking_status", "Confirmed"),
    ServiceSpec("accommodation", "Accommodation booking", "accomm_created_date", "accomm_booking_status"),
    ServiceSpec("library_room", "Library room booking", "room_booking_date", "room_booking_status"),
    ServiceSpec("sports", "Sports field booking", "sports_created_date", "sports_created_date"),
    ServiceSpec("bc", "Building consents", "order_bc", "order_bc"),
    ServiceSpec("rc", "Resource consents", "order_rc", "order_rc"),
    ServiceSpec("licence", "Licences", "order_licence", "order_licence"),
    ServiceSpec("bwof", "Building warrant of fitness renewals", "order_bwof", "order_bwof"),
    ServiceSpec("solicitors", "Solicitors rates statement", "solicitors_created_date", "solicitors_created_date"),
)

SERVICE_CODES = tuple(s.code for s in SERVICES)
BY_CODE = {s.code: s for s in SERVICES}
# Services shown in the co-usage heatmap (renewals of warrants are left out).
MATRIX_CODES = tuple(c for c in SERVICE_CODES if c != "bwof")


def total_services() -> Column:
    """Number of services an enriched row used, by the ``counted`` fields."""
    flags = [F.col(s.counted).isNotNull().cast("int") for s in SERVICES]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total.cast("int")
