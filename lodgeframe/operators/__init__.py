"""DataFrame-in, DataFrame-out building blocks.

* ``reports``     - staff, guest, booking, room, occupancy and revenue aggregates
* ``lookups``     - enriched booking views, searches, listings, interval overlap and availability
* ``dashboard``   - the one-row dashboard, chart series, booking cube, nested report and export rows
* ``sequencing``  - bucketed positions, running totals and carry-forward; range-sorted positions
* ``identifiers`` - serial ids per prefix and dense renumbering
* ``ordering``    - sequential acceptance under unique keys in parallel rounds
* ``changes``     - batch table changes with one outcome per request
* ``roomstate``   - the room status state machine, split per action-id bucket
* ``quality``     - the constraint audit
* ``access``      - page grants and the access-log audit
* ``weather``     - forecast payload flattening and display classes
* ``manifest``    - checksum manifests and their verification
* ``identity``    - duplicate-guest groups by label propagation
* ``approx``      - sketch-based distinct counts
"""
