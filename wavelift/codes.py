"""Source system codes and the values expected by the target system."""

# Values of the ``repo`` column, identifying repositories that share a schema.
INSTALLED = "installed"
CAPTURE = "capture"
FULFILMENT = "fulfilment"
LOCAL = "local"
REMOTE = "remote"

# Product statuses and catalogue codes.
ACTIVE = "active"
SUSPENDED = "suspended"
INACTIVE = "inactive"
INTERNET_CODE = "SUBI000"
SUBSCRIPTION_PREFIX = "SUB"

# Product attribute names.
SUBSCRIBER_ATTR = "subscriber_id"
ADDRESS_ATTR = "installation_address"
PROFILE_ATTR = "mmo_profile"
PROVISIONED_ATTR = "oss_provisioning"
WAVE_ATTRS = (SUBSCRIBER_ATTR, ADDRESS_ATTR, PROFILE_ATTR, PROVISIONED_ATTR)

# Roles that a party can have on a product.
CUSTOMER_ROLE = "customer"
PAYER_ROLE = "payer"

# Order statuses, item actions, the customer order type and order attribute names.
COMPLETED = "completed"
CLOSED_STATUSES = ("completed", "cancelled")
ADD = "add"
MODIFY = "modify"
DELETE = "delete"
CUSTOMER_ORDER_KIND = "CustomerProductOrder"
CUSTOMER_TYPE_ATTR = "customerType"
SALES_CHANNEL_ATTR = "salesChannel"

# Status flags for the whitelist, progress and whitelist_check tables and target acknowledgements.
YES = "Y"
NO = "N"
COUNT_MISMATCH = "X"
ACCEPTED = "S"
REJECTED = "E"

# Prefix mappings for tariff and account type codes.
BUSINESS = "Business"
RESIDENTIAL = "Residential"
TECHNOLOGY_BY_PREFIX = {"DSLA": "ADSL", "DSLV": "VDSL"}
ACCOUNT_TYPE_BY_PREFIX = {"B2B": BUSINESS, "B2C": RESIDENTIAL}

# Constants for the target's service, characteristic and service point records.
SERVICE_NAME = "INTERNET_CHANNEL"
SERVICE_POINT_TYPE = "Rented Metallic"
ADDRESS_PREFIX = "CZ-"
TECHNOLOGY_CHARACTERISTIC = "Technology Type"
TARIFF_CHARACTERISTIC = "Class of Service"
FIXED_CHARACTERISTICS = {
    "Medium": "Metallic",
    "Service Provider": "TMCZ",
    "Channel Owner": "CETIN",
    "Service Model": "WS - MMO",
}
CHARACTERISTICS = tuple(
    sorted([*FIXED_CHARACTERISTICS, TECHNOLOGY_CHARACTERISTIC, TARIFF_CHARACTERISTIC])
)
