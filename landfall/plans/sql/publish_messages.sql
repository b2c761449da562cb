SELECT * FROM published_arrivals
