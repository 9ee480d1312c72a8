"""Stored vocabulary of the hotel system.

Status values are stored in Chinese exactly as the operations system writes
them; every operator compares against these constants and never translates.
"""

# Booking order states: reserved, checked in, completed, cancelled, abnormal.
RESERVED = "预定中"
CHECKED_IN = "已入住"
COMPLETED = "已完成"
CANCELLED = "已取消"
ABNORMAL = "异常"
ORDER_STATES = (RESERVED, CHECKED_IN, COMPLETED, CANCELLED, ABNORMAL)

# Payment states: unpaid, paid, refunded, partially paid.
UNPAID = "未支付"
PAID = "已支付"
REFUNDED = "已退款"
PARTIAL = "部分支付"
PAYMENT_STATES = (UNPAID, PAID, REFUNDED, PARTIAL)

# Room states: free, booked, occupied.
ROOM_FREE = "空闲"
ROOM_BOOKED = "已预订"
ROOM_OCCUPIED = "已入住"

# Staff states: employed, terminated.
EMPLOYED = "在职"
TERMINATED = "离职"

# Allowed genders: male, female.
GENDERS = ("男", "女")

# A booking counts toward occupancy while reserved or checked in.
ACTIVE_STATES = (RESERVED, CHECKED_IN)
# A booking blocks its room unless it is cancelled or completed.
NON_BLOCKING_STATES = (CANCELLED, COMPLETED)

# Room defaults when a new room omits an attribute, and for the two columns
# that older snapshots lack (area 23 and capacity 2 there).
NEW_ROOM_DEFAULTS = {"has_window": 0, "capacity": 1, "area": 23, "price": "0.00", "description": ""}
MIGRATED_ROOM_DEFAULTS = {"area": 23, "capacity": 2}

# Room price bands used by the dashboard: economy (<200), comfort (200-400), luxury (>400).
PRICE_BAND_ECONOMY = "经济型 (<200)"
PRICE_BAND_COMFORT = "舒适型 (200-400)"
PRICE_BAND_LUXURY = "豪华型 (>400)"

# Page grants per department name: front office, housekeeping, catering,
# finance, human resources. Other departments have no grant.
DEPARTMENT_PAGES = {
    "前厅部": ("rooms", "orders", "customers"),
    "客房部": ("rooms",),
    "餐饮部": ("orders",),
    "财务部": ("orders", "customers", "analytics"),
    "人事部": ("employees",),
}
# Pages every signed-in user may open.
OPEN_PAGES = ("dashboard", "weather", "theme")
ADMIN_ROLE = "admin"

# Weather icon classes, first match wins: sunny; cloudy or overcast; rain;
# snow; thunder or lightning; fog or haze. Anything else is cloud.
WEATHER_ICON_RULES = (
    (("晴",), "sun"),
    (("云", "阴"), "cloud"),
    (("雨",), "rain"),
    (("雪",), "snow"),
    (("雷", "电"), "storm"),
    (("雾", "霾"), "smog"),
)
WEATHER_ICON_DEFAULT = "cloud"
# Weekday names, Sunday first.
WEEKDAY_NAMES = ("周日", "周一", "周二", "周三", "周四", "周五", "周六")
