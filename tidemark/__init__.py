"""tidemark: link export bills of lading to ship-tracking port calls on Spark.

The package turns raw export declarations and vessel movement data into a
published shipment table:

* ``plans.movements`` cleans port calls and derives loading departures and
  foreign arrivals;
* ``plans.resolve`` turns free-text ship, grade, company and port names into codes;
* ``plans.voyages`` matches each bill to a departure and the next foreign arrival;
* ``plans.matching`` is the place cascade (city, customs port, state) side analysis;
* ``plans.reconcile`` and ``plans.refresh`` diff the result against the published
  table and publish a new version;
* ``streaming`` keeps bill resolution and call cleaning current from file streams.
"""

from tidemark.config import Params

__all__ = ["Params"]
