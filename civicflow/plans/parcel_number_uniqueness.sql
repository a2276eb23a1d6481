-- Parcel numbers held by more than one row of the roll.
SELECT parcel_no, count(*) AS rows FROM parcels WHERE parcel_no IS NOT NULL GROUP BY parcel_no HAVING count(*) > 1
