"""Shared SQL fragments for the reference queries kept beside each job.

The reference SQL runs in DuckDB over the archive's tables registered as
views under their names; tests compare each job with it.
"""

READING_COLUMNS = "morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature"

# Readings as they come out of a grouping: -0.0 and 0.0 are one value, shown as 0.0.
GROUPED_READINGS = (
    "morningTemperature + 0.0 AS morningTemperature, afternoonTemperature + 0.0 AS afternoonTemperature, "
    "eveningTemperature + 0.0 AS eveningTemperature, nightTemperature + 0.0 AS nightTemperature"
)

# Documents with the stored instant decoded to its UTC calendar date.
DECODED_DOCUMENTS = (
    "decoded AS (SELECT _id, station, morningTemperature, afternoonTemperature, eveningTemperature, "
    "nightTemperature, CAST(date AT TIME ZONE 'UTC' AS DATE) AS date FROM weather_archive)"
)

# Null-safe equality of the (station, date) key between aliases a and b.
SAME_KEY = "a.station IS NOT DISTINCT FROM b.station AND a.date IS NOT DISTINCT FROM b.date"

# Null-safe equality of the whole payload between aliases a and b.
SAME_PAYLOAD = (
    SAME_KEY
    + " AND a.morningTemperature IS NOT DISTINCT FROM b.morningTemperature"
    + " AND a.afternoonTemperature IS NOT DISTINCT FROM b.afternoonTemperature"
    + " AND a.eveningTemperature IS NOT DISTINCT FROM b.eveningTemperature"
    + " AND a.nightTemperature IS NOT DISTINCT FROM b.nightTemperature"
)
