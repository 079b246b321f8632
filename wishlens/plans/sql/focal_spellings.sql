SELECT spelling FROM brand_rules WHERE is_focal
