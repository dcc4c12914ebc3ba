"""Game enumerations the telemetry refers to by number.

The lists are in code order: a name's position is its code (its bit number
for the two bit sets). They must match the game's own lists exactly.
"""

# Transfer reasons, codes 0 to 114 in order; code 255 and anything else is NONE.
TRANSFER_REASONS = [
    "GARBAGE", "CRIME", "SICK", "DEAD", "WORKER0", "WORKER1", "WORKER2", "WORKER3",
    "STUDENT1", "STUDENT2", "STUDENT3", "FIRE", "BUS", "OIL", "ORE", "LOGS", "GRAIN",
    "GOODS", "PASSENGER_TRAIN", "COAL", "FAMILY0", "FAMILY1", "FAMILY2", "FAMILY3",
    "SINGLE0", "SINGLE1", "SINGLE2", "SINGLE3", "PARTNER_YOUNG", "PARTNER_ADULT",
    "SHOPPING", "PETROL", "FOOD", "LEAVE_CITY0", "LEAVE_CITY1", "LEAVE_CITY2",
    "ENTERTAINMENT", "LUMBER", "GARBAGE_MOVE", "METRO_TRAIN", "PASSENGER_PLANE",
    "PASSENGER_SHIP", "DEAD_MOVE", "DUMMY_CAR", "DUMMY_TRAIN", "DUMMY_SHIP",
    "DUMMY_PLANE", "SINGLE0B", "SINGLE1B", "SINGLE2B", "SINGLE3B", "SHOPPINGB",
    "SHOPPINGC", "SHOPPINGD", "SHOPPINGE", "SHOPPINGF", "SHOPPINGG", "SHOPPINGH",
    "ENTERTAINMENTB", "ENTERTAINMENTC", "ENTERTAINMENTD", "TAXI", "CRIMINAL_MOVE",
    "TRAM", "SNOW", "SNOW_MOVE", "ROAD_MAINTENANCE", "SICK_MOVE", "FOREST_FIRE",
    "COLLAPSED", "COLLAPSED2", "FIRE2", "SICK2", "FLOODWATER", "EVACUATEA",
    "EVACUATEB", "EVACUATEC", "EVACUATED", "EVACUATE_VIPA", "EVACUATE_VIPB",
    "EVACUATE_VIPC", "EVACUATE_VIPD", "FERRY", "CABLE_CAR", "BLIMP", "MONORAIL",
    "TOURIST_BUS", "PARK_MAINTENANCE", "TOURISTA", "TOURISTB", "TOURISTC", "TOURISTD",
    "MAIL", "UNSORTED_MAIL", "SORTED_MAIL", "OUTGOING_MAIL", "INCOMING_MAIL",
    "ANIMAL_PRODUCTS", "FLOURS", "PAPER", "PLANED_TIMBER", "PETROLEUM", "PLASTICS",
    "GLASS", "METALS", "LUXURY_PRODUCTS", "GARBAGE_TRANSFER", "PASSENGER_HELICOPTER",
    "FISH", "TROLLEYBUS", "ELDERCARE", "CHILDCARE", "INTERCITY_BUS", "BIOFUEL_BUS",
    "CASH",
]
NO_REASON = "NONE"
NO_REASON_CODE = 255

# Vehicle categories, bits 0 to 41 in order.
VEHICLE_CATEGORIES = [
    "NONE", "BICYCLE", "PASSENGER_CAR", "CARGO_TRUCK", "BUS", "TROLLEYBUS", "TAXI",
    "PASSENGER_PLANE", "CARGO_PLANE", "PRIVATE_PLANE", "PASSENGER_COPTER",
    "PASSENGER_BALLOON", "PASSENGER_BLIMP", "PASSENGER_SHIP", "CARGO_SHIP",
    "PASSENGER_FERRY", "FISHING_BOAT", "PASSENGER_TRAIN", "CARGO_TRAIN", "METRO_TRAIN",
    "MONORAIL", "TRAM", "CABLE_CAR", "AMBULANCE", "HEARSE", "POLICE", "DISASTER",
    "FIRETRUCK", "POST_TRUCK", "GARBAGE_TRUCK", "MAINTENANCE_TRUCK", "PARK_TRUCK",
    "SNOW_TRUCK", "VACUUM_TRUCK", "AMBULANCE_COPTER", "FIRE_COPTER", "POLICE_COPTER",
    "DISASTER_COPTER", "ROCKET", "METEOR", "VORTEX", "BANK_TRUCK",
]

# Vehicle flags, bits 0 to 36 in order.
VEHICLE_FLAGS = [
    "CREATED", "DELETED", "SPAWNED", "INVERTED", "TRANSFER_TO_TARGET",
    "TRANSFER_TO_SOURCE", "EMERGENCY1", "EMERGENCY2", "WAITING_PATH", "STOPPED",
    "LEAVING", "ARRIVING", "REVERSED", "TAKING_OFF", "FLYING", "LANDING",
    "WAITING_SPACE", "WAITING_CARGO", "GOING_BACK", "WAITING_TARGET", "IMPORTING",
    "EXPORTING", "PARKING", "CUSTOM_NAME", "ON_GRAVEL", "WAITING_LOADING", "CONGESTION",
    "DUMMY_TRAFFIC", "UNDERGROUND", "TRANSITION", "INSIDE_BUILDING", "LEFT_HAND_DRIVE",
    "FLOATING", "BLOWN", "YIELDING", "END_STOP", "TRANSFER_TO_SERVICE_POINT",
]

# Ambulance states as sent on the wire, plus the two terminal states.
UNIT_STATES = ["EMERGENCY", "WAIT", "RETURN_FULL", "RETURN_EMPTY", "CONFUSED",
               "DESTROYED", "STALE"]
RETURNING_STATES = ["RETURN_FULL", "RETURN_EMPTY"]
TERMINAL_STATES = ["DESTROYED", "STALE"]
# States that keep a unit busy; the daily grid shows these plus the terminals.
ASSIGNED_STATES = ["EMERGENCY", "WAIT", "RETURN_FULL", "RETURN_EMPTY"]
GRID_STATES = ASSIGNED_STATES + TERMINAL_STATES
