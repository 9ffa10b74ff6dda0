"""Jobs wired from tables: each public function takes (spark, base folder)."""
