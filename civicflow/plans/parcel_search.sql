-- Parcels whose number contains '00012', ignoring case.
SELECT parcel_no, address, owner_name FROM parcels WHERE strpos(lower(parcel_no), '00012') > 0
