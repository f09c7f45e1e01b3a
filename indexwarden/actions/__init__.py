"""Corporate actions: file deliveries, provider updates and bookings."""
