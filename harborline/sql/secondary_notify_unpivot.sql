-- Distinct (bill, slot, party code) of the ten secondary notify party columns.
SELECT DISTINCT identifier, CAST(slot AS INTEGER) AS slot, party_code FROM (
  SELECT identifier, unnest(range(1, 11)) AS slot,
         unnest([secondary_notify_party_1, secondary_notify_party_2, secondary_notify_party_3,
                 secondary_notify_party_4, secondary_notify_party_5, secondary_notify_party_6,
                 secondary_notify_party_7, secondary_notify_party_8, secondary_notify_party_9,
                 secondary_notify_party_10]) AS party_code
  FROM ams_header WHERE identifier IS NOT NULL)
WHERE party_code IS NOT NULL
