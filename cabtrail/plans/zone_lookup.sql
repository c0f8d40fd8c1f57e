SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones
