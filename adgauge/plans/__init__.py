"""Pipeline stages from raw tables to recommendations, implemented as lazy DataFrame transformations."""
