SELECT {available:COLUMNS(*)} FROM process_bid_records
