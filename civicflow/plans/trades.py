"""The trades whose permits land in feeds of their own."""

#: Own names of the issue date, kind of work, use code and zoning in each trade's feed.
TRADES = {
    "elevator": ("permit_issued", "elv_type_of_work", "elv_type_of_use", "elv_zoning_dist"),
    "plumbing": ("permit_applied", "plm_work", "plm_use", "plm_zoning"),
    "electrical": ("permit_issued", "ele_type_work", "ele_type_use", "ele_zoning_dist"),
    "boiler": ("permit_issued", "bpv_type_work", "bpv_type_use", "bpv_zone"),
    "mechanical": ("permit_issued", "mec_work", "mec_use", "mec_zoning_dist"),
}
